import math
import random

import pytest
from pyspark.sql import functions as F

from forkcast.llm import jobs, top_k
from forkcast.llm.expected import NEAREST_EMBEDDINGS_SQL
from forkcast.llm.top_k import quantize, top_k_search
from tests.llm.support import run_sql, table, with_clashing_columns
from tests.support import assert_same_rows, rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(vectors):
        return [
            (i, vector)
            for i, vector in vectors
            if i is not None and vector is not None and None not in vector
        ]

    neighbors = []
    for query_id, query in drop_nulls(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in drop_nulls(candidates)
            if i != query_id
        ]
        neighbors += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize("spread", [0, 1, 40, 10**9])
def test_search_is_exact_across_tiles_with_ties_and_edge_cases(spark, spread):
    rng = random.Random(spread)
    vectors = [
        (i, [rng.randint(-spread, spread) for _ in range(3)]) for i in range(-5, 90)
    ]
    vectors += [(100 + i, vectors[0][1]) for i in range(40)]
    vectors += [
        vectors[3],
        (200, None),
        (201, [1, None, 1]),
        (202, []),
        (203, [spread]),
        (None, [1, 1, 1]),
    ]
    queries = [*vectors[::7], *vectors[-6:], vectors[0]]
    input_dfs = (
        with_clashing_columns(table(spark, data, VECTOR_SCHEMA))
        for data in (queries, vectors)
    )
    assert rows(top_k_search(*input_dfs, k=5, block_rows=16)) == brute_force_top_k(
        queries, vectors, 5
    )


def test_query_block_size_is_bounded(spark, monkeypatch):
    block_sizes = []
    original_search = top_k._search_block

    def search_spy(block, *args):
        block_sizes.append(block.count())
        return original_search(block, *args)

    monkeypatch.setattr(top_k, "_search_block", search_spy)
    vectors = [(i, [i % 3, 1]) for i in range(90)]
    vectors_df = table(spark, vectors, VECTOR_SCHEMA)
    assert rows(
        top_k_search(vectors_df, vectors_df, 2, block_rows=30)
    ) == brute_force_top_k(vectors, vectors, 2)
    assert sum(block_sizes) == 90 and max(block_sizes) < 45


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors = [(1, [3, -4]), (2, [-3, 4]), (3, [0, 0])]
    small_df = table(spark, vectors, VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert rows(top_k_search(small_df, small_df, 5)) == brute_force_top_k(
        vectors, vectors, 5
    )
    assert (
        rows(top_k_search(small_df, empty_df, 5))
        == rows(top_k_search(empty_df, small_df, 5))
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    large_values_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="may not fit"):
        top_k_search(large_values_df, large_values_df, 1)


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = table(
        spark, [([0.5, -0.001, math.nan, math.inf, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantize(F.col("v"))).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.nearest_embeddings(spark, data_dir),
        run_sql(data_dir, NEAREST_EMBEDDINGS_SQL),
    )
