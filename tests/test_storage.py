from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forkcast.scratch import materialize, scratch_scope, get_checkpoint_root
from forkcast.sources import published
from forkcast.sources.published import DELETED_COLUMN, Outputs, Table
from forkcast.sources.text_files import (
    read_features_csv,
    read_json_records,
    write_features_csv,
)
from tests.samples import EDGE_CASE_NAMES
from tests.support import physical_plan, rows


@pytest.fixture
def table(spark, tmp_path):
    return Outputs(spark, str(tmp_path)).table("things", ["id"])


def things(spark, *records):
    """Build a change set from (id, value) pairs. A null value marks the key as deleted."""
    return spark.createDataFrame(records, "id bigint, value string").withColumn(
        DELETED_COLUMN, F.col("value").isNull()
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    for write in (table.replace, table.merge):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert table.read().count() == 3


def test_reader_keeps_its_snapshot_after_replace(spark, table):
    previous_df = table.replace(spark.range(3))
    assert table.replace(spark.range(5)).count() == 5
    assert previous_df.count() == 3
    assert len(table.superseded_folders()) == 1


def test_single_key_read_prunes_other_buckets(spark, tmp_path):
    table = Outputs(spark, str(tmp_path)).table("things", ["id"], bucket_by="value")
    table.replace(spark.range(1000).selectExpr("id", "string(id % 100) AS value"))
    key_df = things(spark, (0, "7"))
    file_counts = [
        df.select(F.input_file_name()).distinct().count()
        for df in (table.read(around=key_df), table.read())
    ]
    assert file_counts == [1, published.MIN_BUCKETS]
    assert "PartitionFilters: [isnotnull(_bucket" in physical_plan(
        table.read(around=key_df)
    )

    table.merge(things(spark, (7, "8"), (8, "7"), (107, None)))
    matched_df = table.read(around=key_df).where("value = '7'").select("id")
    assert rows(matched_df) == [(8,), *((n,) for n in range(207, 1000, 100))]


def test_reading_unpublished_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_replaces_all_rows_for_matching_keys(spark, table):
    table.merge(things(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.merge(things(spark, (1, "e"), (2, None), (3, None), (4, "f"), (9, None)))
    table.merge(things(spark, (3, "g"), (4, "h"), (4, "i")))
    unkeyed_table = Table(table.location)
    assert rows(unkeyed_table.read()) == [(1, "e"), (3, "g"), (4, "h"), (4, "i")]
    with pytest.raises(ValueError, match="needs a key"):
        unkeyed_table.merge(things(spark, (1, "j")))


@pytest.mark.parametrize(("size", "folders"), [(5, 1), (50_000, 2)])
def test_change_sets_are_compacted_without_rewriting_large_snapshot(
    spark, table, monkeypatch, size, folders
):
    monkeypatch.setattr(published, "MAX_CHANGE_SETS", 3)
    table.replace(spark.range(size).withColumn("value", F.lit("old")))
    for batch_id, record in enumerate([(0, None), (1, "a"), (1, "b")]):
        table.merge(things(spark, record), batch_id)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == folders
    assert table.last_batch() == 2
    table.merge(things(spark, (2, "c")))
    assert rows(table.read().where("id < 4")) == [(1, "b"), (2, "c"), (3, "old")]


@pytest.mark.parametrize("fold_after", [1, 2, 16])
def test_late_change_with_lower_precedence_is_ignored(
    spark, table, monkeypatch, fold_after
):
    monkeypatch.setattr(published, "MAX_CHANGE_SETS", fold_after)
    precedence_table = Table(table.location, ["id"], precedence=["stamp"])
    for changes in ([(1, None), (2, 5)], [(1, 3), (2, 4)], [(1, 2)], [(1, 3)]):
        precedence_table.merge(spark.createDataFrame(changes, "id int, stamp int"))
    assert rows(precedence_table.read()) == [(1, 3), (2, 5)]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, "", " ", " padded\t", '""', "\\", "\\N", "null", "NaN"]
    texts += ["a\rb", "\n", "#x", "\ufeffx", "a\x00b"]
    schema = "id bigint, text string, number double"
    df = spark.createDataFrame(
        [(i, text, 1 / (i + 3)) for i, text in enumerate(texts)], schema
    )
    write_features_csv(df, str(tmp_path / "csv"))
    assert rows(read_features_csv(spark, str(tmp_path / "csv"), schema)) == rows(df)
    assert (
        dict(read_features_csv(spark, str(tmp_path / "csv")).dtypes)["number"]
        == "double"
    )


def test_read_json_records_merges_schemas_across_files(spark, tmp_path):
    for i, body in enumerate(
        ['[{"a": "x"},\n{"a": "y"}]', '[{"b": 2, "a": "z"}]', "[]"]
    ):
        (tmp_path / f"{i}.json").write_text(body)
    assert rows(read_json_records(spark, str(tmp_path))) == [
        ("x", None),
        ("y", None),
        ("z", "2"),
    ]


def test_materialize_uses_checkpoint_dir_and_scope_deletes_only_its_own_tables(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": tmp_path,
        }
    )
    outer_path = Path(
        urlparse(materialize(spark.range(1), "outer").inputFiles()[0]).path
    )
    with scratch_scope(spark):
        inner_path = Path(
            urlparse(materialize(spark.range(1), "inner").inputFiles()[0]).path
        )
        assert inner_path.exists() and inner_path.is_relative_to(tmp_path)
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(yarn_session)
