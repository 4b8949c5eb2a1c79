"""Tests that each stream converges to the batch result regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forkcast.jobs import streams, updates
from forkcast.jobs.sql import expected_sql
from forkcast.sources.published import Outputs, Table
from tests.samples import add_file, awkward_tables
from tests.support import assert_same_rows, run_sql

STREAMS = [
    (streams.stream_code_frequency, "inspections", "stream_code_frequency"),
    (streams.stream_monthly_outcomes, "inspections", "stream_monthly_outcomes"),
    (streams.stream_restaurant_state, "inspections", "stream_restaurant_state"),
    (streams.stream_name_profiles, "inspections", "stream_name_profiles"),
    (streams.stream_history_features, "inspections", "stream_history_features"),
    (streams.stream_apply_updates, "inspection_updates", "merge_inspection_updates"),
    (streams.stream_feed_ingest, "feed_pages", "stream_feed_ingest"),
]


@pytest.mark.parametrize(("job", "source", "expected"), STREAMS)
def test_stream_matches_batch_with_late_data_and_crash_after_merge(
    spark, tmp_path, monkeypatch, job, source, expected
):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    if source == "inspection_updates":
        add_file(data_dir, "inspections", awkward_tables()["inspections"])
    source_table = awkward_tables()[source]
    first, second, third = (
        source_table.take(list(range(offset, source_table.num_rows, 3)))
        for offset in range(3)
    )
    original_merge = Table.merge

    def merge_then_crash(table, changes, batch=None):
        original_merge(table, changes, batch)
        if batch is not None:
            raise RuntimeError("stopped before the batch was acknowledged")

    add_file(data_dir, source, first)
    job(spark, data_dir, out_dir)
    add_file(data_dir, source, second)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="acknowledged"
    ):
        patch.setattr(Table, "merge", merge_then_crash)
        job(spark, data_dir, out_dir)
    add_file(data_dir, source, third)
    assert_same_rows(
        job(spark, data_dir, out_dir), run_sql(data_dir, expected_sql(expected))
    )


@pytest.mark.parametrize(
    "job", [streams.stream_history_features, streams.stream_name_profiles]
)
def test_single_record_batch_reads_one_file_of_stored_table(
    spark, tmp_path, monkeypatch, job
):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    inspections = awkward_tables()["inspections"]
    add_file(data_dir, "inspections", inspections)
    job(spark, data_dir, out_dir)
    original_read, file_counts = Table.read, []

    def read_spy(table, around=None):
        if table.last_batch() == 0:
            file_counts.append(
                original_read(table, around)
                .select(F.input_file_name())
                .distinct()
                .count()
            )
        return original_read(table, around)

    late_record = {
        "row_id": -1,
        "camis": "1",
        "dba": "LATE",
        "inspection_date": "2021-01-01T00:00:00.000",
    }
    add_file(
        data_dir,
        "inspections",
        inspections.from_pylist([late_record], inspections.schema),
    )
    monkeypatch.setattr(Table, "read", read_spy)
    job(spark, data_dir, out_dir)
    assert file_counts == [1]


def test_feed_ingest_records_bad_responses(spark, awkward_dir, tmp_path):
    streams.stream_feed_ingest(spark, awkward_dir, str(tmp_path))
    expected = sum(
        run_sql(awkward_dir, expected_sql("feed_pull_audit"))[
            "bad_responses"
        ].to_pylist()
    )
    assert (
        Outputs(spark, str(tmp_path))
        .table("landing_faults", ["response_id"])
        .read()
        .count()
        == expected
    )


def test_merge_inspection_updates_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df, second_run_df = (
        updates.merge_inspection_updates(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)


def test_incremental_history_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    updates.incremental_history_update(spark, awkward_dir, str(tmp_path))
    assert updates.incremental_history_update(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    add_file(
        tmp_path / "next",
        "inspections",
        run_sql(awkward_dir, expected_sql("merge_inspection_updates")),
    )
    expected = run_sql(tmp_path / "next", expected_sql("stream_history_features"))
    history_df = Outputs(spark, str(tmp_path)).table("history", ["row_id"]).read()
    assert_same_rows(history_df.select(*expected.column_names), expected)


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="inspections.parquet"):
        streams.stream_code_frequency(spark, str(tmp_path))
