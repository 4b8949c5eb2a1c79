"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints differ in at most ``d`` bits, one of their ``m`` segments differs in at most ``d // m``. Each
segment therefore gets a hash table, each entry probes the small Hamming ball around its segment, and the candidates
are verified on all 64 bits. The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import connected_components
from forkcast.llm.frames import map_texts, checkpoint_and_cleanup, unwrap, wrap
from forkcast.llm.texts import (
    as_numpy,
    iter_batch_slices,
    sizes_to_bounds,
    byte_view,
    list_bounds,
    parent_indices_and_positions,
    split_words,
)
from forkcast.operators.joins import lookup_join
from forkcast.session import register_pickle_by_value

HASH_SEED = 42
PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute each full text's fingerprint: the bits that are set in over half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all the words if there are fewer. A null text, or one without words, has fingerprint 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        text_col,
        "long",
        at_once=1 << 19,
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, where ``component_id`` is the smallest id in its cluster.

    Clusters are connected components of fingerprints within Hamming distance ``max_distance``. Texts without words
    share a cluster, like any other exact duplicates. Duplicate rows are preserved. Rows with a null id are clustered
    too, but ``component_id`` is null only if every id in the cluster is. Empty input gives an empty result.
    """
    clustered = _with_cluster_representative(
        docs, F.col(id_col), simhash(text_col, shingle_words), max_distance
    )
    return clustered.select(
        F.col("key").alias("doc_id"),
        "fingerprint",
        F.coalesce("first", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each cluster found by ``cluster_near_duplicates``.

    Null ids sort last, and rows with the same id and text are deduplicated. The lookup table holds only the keys
    with rows to drop, so no text is shuffled when there are few of them.
    """
    doc_id = F.col(id_col)
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )
    cluster_members = _with_cluster_representative(
        docs, key, simhash(text_col, shingle_words), max_distance
    ).where("first IS NOT NULL")
    representative_counts = cluster_members.groupBy("key").agg(
        F.count_if(F.col("key") == F.col("first")).alias("leading")
    )
    duplicate_keys = checkpoint_and_cleanup(
        representative_counts.where(F.col("leading") != 1), "duplicates"
    )

    joined = lookup_join(wrap(docs, key=key), duplicate_keys, "key", "key")
    deduplicated = joined.where(F.col("leading").isNull())
    if not duplicate_keys.where(F.col("leading") > 1).isEmpty():
        deduplicated = deduplicated.union(
            joined.where(F.col("leading") > 1).dropDuplicates(["key"])
        )
    return unwrap(deduplicated)


def _with_cluster_representative(
    docs: DataFrame, key: Column, fingerprint: Column, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its cluster (null for singletons).

    Identical fingerprints are deduplicated before the search.
    """
    fingerprints = checkpoint_and_cleanup(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint")), "fingerprints"
    )
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct = checkpoint_and_cleanup(
        by_fingerprint.agg(F.min("key").alias("key"), F.count("*").alias("rows")),
        "distinct",
    )
    components = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "component"
    )
    duplicates = distinct.join(components, "fingerprint", "left").where(
        "component IS NOT NULL OR rows > 1"
    )
    duplicates = checkpoint_and_cleanup(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
        "shared",
    )
    representatives = checkpoint_and_cleanup(
        duplicates.groupBy("component").agg(F.min("key").alias("first")), "firsts"
    )
    clusters = checkpoint_and_cleanup(
        lookup_join(duplicates, representatives, "component", "fingerprint").select(
            "fingerprint", "first"
        ),
        "classes",
    )
    return lookup_join(fingerprints, clusters, "fingerprint", "key")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all fingerprint pairs within ``max_distance``.

    The ``fingerprint`` values must be distinct. Each hash table row holds one block of a bucket's entries. Skewed
    buckets are split into many blocks, so no task holds more than two blocks of one at a time. Each task reduces
    the edges it finds to one star graph per component.
    """
    if segments not in (2, 4, 8):
        raise ValueError("A fingerprint is cut into 2, 4 or 8 segments.")
    segment_bits = 64 // segments
    fingerprint = F.col("fingerprint")
    bucket = F.col("bucket")
    segment_values = (
        F.shiftrightunsigned(fingerprint, n * segment_bits).bitwiseAND(
            (1 << segment_bits) - 1
        )
        for n in range(segments)
    )
    buckets = F.array(
        *(
            value + (segment << segment_bits)
            for segment, value in enumerate(segment_values)
        )
    )
    entries = fingerprints.select(fingerprint, F.explode(buckets).alias("bucket"))
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    skewed_buckets = checkpoint_and_cleanup(
        block_counts.where(F.col("blocks") > 1), "crowded-buckets"
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    entries_with_counts = lookup_join(entries, skewed_buckets, "bucket", "fingerprint")
    hash_table = entries_with_counts.groupBy(
        "bucket", F.pmod(F.hash(fingerprint), num_blocks).alias("block")
    )
    hash_table = checkpoint_and_cleanup(
        hash_table.agg(F.collect_list(fingerprint).alias("entries")), "segment-tables"
    )

    bit_flips = (
        positions
        for radius in range(max_distance // segments + 1)
        for positions in combinations(range(segment_bits), radius)
    )
    flip_mask = F.explode(
        F.array(
            *(
                F.lit(sum(1 << bit for bit in positions)).cast("long")
                for positions in bit_flips
            )
        )
    )
    probes = hash_table.select(
        bucket.alias("home"), F.col("entries").alias("probing"), flip_mask.alias("flip")
    )
    probes = lookup_join(
        probes.withColumn("bucket", F.col("home").bitwiseXOR(F.col("flip"))),
        skewed_buckets,
        "bucket",
        "probing",
    )
    # Hamming distance is symmetric, so only the higher bucket of a pair probes. Single-entry buckets skip the self-probe.
    probes = probes.where(
        (bucket < F.col("home"))
        | (F.col("flip") == 0) & (F.greatest(F.size("probing"), num_blocks) > 1)
    )
    candidates = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).join(hash_table, ["bucket", "block"])

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in _find_close_pairs(
                batch["probing"], batch["entries"], max_distance
            ):
                yield pa.record_batch(_to_star_edges(a, b), ["a", "b"])

    register_pickle_by_value()
    # The star edges depend on row order within a task. Checkpoint them to avoid mixing output from different attempts.
    return checkpoint_and_cleanup(
        candidates.select("probing", "entries").mapInArrow(
            verify_candidates, "a long, b long"
        ),
        "stars",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, bounds = split_words(pc.ascii_lower(texts))
    word_bytes, offsets = byte_view(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, position = parent_indices_and_positions(shingle_counts)
    first_word = bounds[text_idx] + position
    starts = offsets[first_word]
    ends = offsets[np.minimum(first_word + shingle_words, bounds[text_idx + 1])] - 1

    data = word_bytes.tobytes()
    hashes = np.empty(len(first_word), np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    text_starts = sizes_to_bounds(shingle_counts)[non_empty]
    for bit in range(64 if len(non_empty) else 0):
        votes = np.add.reduceat((hashes >> bit) & 1, text_starts)
        fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _find_close_pairs(
    left: pa.Array, right: pa.Array, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``max_distance`` from the cross product of each row's left and right blocks."""
    left_values = as_numpy(left.flatten())
    right_values = as_numpy(right.flatten())
    left_bounds = list_bounds(left)
    right_bounds = list_bounds(right)
    right_sizes = np.diff(right_bounds)
    pair_counts = np.diff(left_bounds) * right_sizes
    for batch in iter_batch_slices(sizes_to_bounds(pair_counts), PAIR_BATCH_SIZE):
        row, pair_idx = parent_indices_and_positions(pair_counts[batch])
        left_idx, right_idx = np.divmod(pair_idx, right_sizes[batch][row])
        a = left_values[left_bounds[batch][row] + left_idx]
        b = right_values[right_bounds[batch][row] + right_idx]
        is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield a[is_close], b[is_close]


def _to_star_edges(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root vertex to its root, the smallest vertex in its connected component."""
    vertices, edges = np.unique(np.concatenate((a, b)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(vertices))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    non_roots = np.flatnonzero(parent != np.arange(len(vertices)))
    return [vertices[non_roots], vertices[parent[non_roots]]]
