import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from forkcast.llm import jobs
from forkcast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=7)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == list(range(size))
        == permutation.backward(positions).tolist()
    )


def test_permutations_are_uncorrelated_and_scale_to_large_domains():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10_000, seed).forward(indices) for seed in (0, 1)
    )
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.04
    large_permutation = FeistelPermutation(10**15)
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )


def test_shard_assignment_is_determined_by_row_number_regardless_of_partitioning(spark):
    docs = spark.range(500).selectExpr("id * id - 70 AS doc_id")
    positions = FeistelPermutation(500, seed=3).forward(np.arange(500)).tolist()
    for input_df in (docs, docs.repartition(7)):
        assignments = rows(assign_shards(input_df, "doc_id", 24, seed=3))
        assert [slot * 24 + shard for _, shard, slot in assignments] == positions


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000, *["same"] * 60]
    assignments = assign_shards(
        with_clashing_columns(documents(spark, texts, [None] * 9 + [1] * 60)),
        "doc_id",
        5,
    )
    assert sorted(
        slot * 5 + shard
        for shard, slot in assignments.select("shard", "slot").collect()
    ) == list(range(69))
    assert rows(assignments.select("serial", "position").distinct()) == [
        ("extra", "extra")
    ]
    assert assign_shards(documents(spark, []), "doc_id", 5).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), "id", 3), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(33))


def test_sharding_job_balances_rows_and_reports_checksums(spark, data_dir):
    texts = dict(
        jobs.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assignments = jobs.document_shards(spark, data_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in assignments} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    shard_sizes = Counter(row.shard for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
