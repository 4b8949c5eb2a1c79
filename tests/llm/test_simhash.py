import random
from itertools import combinations

import pytest
import xxhash

from forkcast.llm import jobs
from forkcast.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "distance, segments, block_size", [(3, 2, 512), (3, 2, 8), (5, 4, 8), (0, 2, 8)]
)
def test_hamming_edge_components_match_brute_force(
    spark, distance, segments, block_size
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    same_bucket_values = [values[0] ^ rng.getrandbits(18) for _ in range(200)]
    values = {value - 2**63 for value in values + same_bucket_values}
    edges = find_hamming_edges(
        table(spark, list(zip(values)), "fingerprint long"),
        distance,
        segments,
        block_size,
    )
    assert connected_components(values, edges.collect()) == brute_force_clusters(
        {value: value for value in values}, distance
    )


def test_dense_cluster_produces_far_fewer_edges_than_matching_pairs(spark):
    assert find_hamming_edges(spark.range(1024).toDF("fingerprint")).count() < 8 * 1024


def test_clusters_match_brute_force_on_edge_cases(spark, as_if_large):
    base = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base} {generate_text(n, n)}" for n in range(1, 25)),
        base.upper(),
        *[base] * 60,
        generate_text(2, 80_000),
    ]
    fingerprints = {i: fingerprint(text) for i, text in enumerate(texts)}
    actual = rows(
        cluster_near_duplicates(with_clashing_columns(documents(spark, texts)))
    )
    expected = [
        (i, fingerprints[i], cluster_id)
        for i, cluster_id in brute_force_clusters(fingerprints).items()
    ]
    assert [
        (i, value % 2**64, cluster_id) for i, value, cluster_id in actual
    ] == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    a, b, c, d = (generate_text(n, 500) for n in range(4))
    docs = documents(
        spark,
        [a, f"{a} more", a, b, b, c, c, d, None, ""],
        [5, 4, None, 7, 7, None, None, 7, 8, 9],
    )
    deduplicated = drop_near_duplicates(with_clashing_columns(docs))
    assert set(deduplicated.columns) >= {"key", "leading"}
    assert rows(deduplicated.select("doc_id", "text")) == [
        (None, c),
        (4, f"{a} more"),
        *sorted([(7, b), (7, d)]),
        (8, None),
    ]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_job_matches_brute_force(spark, data_dir):
    texts = jobs.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows(texts)}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in brute_force_clusters(fingerprints).items()
    ]
    assert rows(jobs.near_duplicates(spark, data_dir)) == expected
