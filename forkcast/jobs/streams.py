"""Streaming jobs. Each processes the data that has arrived since its last run in ``out_dir`` and returns its table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forkcast.jobs.refresh import get_or_train_release
from forkcast.jobs.updates import get_or_create_ledger
from forkcast.plans.changes import get_surviving_records
from forkcast.plans.feed import PAGE_KEY
from forkcast.plans.live_history import HISTORY_COLUMNS
from forkcast.plans.serving import predict_next
from forkcast.scratch import materialize
from forkcast.sources.published import Outputs
from forkcast.sources.tables import stream_table
from forkcast.streaming import profiles, records, totals
from forkcast.streaming.sink import run_available_now, merge_into


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest records from downloaded pages as responses arrive, deduplicating retried pages."""
    outputs = Outputs(spark, out_dir)
    pages_table = outputs.table("landed_pages", PAGE_KEY, precedence=["response_id"])
    errors_table = outputs.table("landing_faults", ["response_id"])
    run_available_now(
        records.ingest_pages(
            pages_table, errors_table, stream_table(spark, data_dir, "feed_pages")
        )
    )
    return records.read_ingested_records(pages_table)


def stream_apply_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a change stream to the raw records, handling duplicate and out-of-order events."""
    ledger = get_or_create_ledger(spark, data_dir, Outputs(spark, out_dir))
    run_available_now(
        records.maintain_ledger(
            ledger, stream_table(spark, data_dir, "inspection_updates")
        )
    )
    return get_surviving_records(ledger.read())


def stream_history_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each record's history features, recomputing subsequent rows when a record arrives late."""
    table = Outputs(spark, out_dir).table("live_history", ["row_id"], bucket_by="camis")
    run_available_now(
        records.maintain_history(table, stream_table(spark, data_dir, "inspections"))
    )
    return table.read().select("row_id", *HISTORY_COLUMNS)


def stream_name_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep each name's recency-weighted profile up to date between refreshes."""
    table = Outputs(spark, out_dir).table("live_profiles", ["dba"], bucket_by="dba")
    run_available_now(
        profiles.maintain_profiles(table, stream_table(spark, data_dir, "inspections"))
    )
    return table.read().select(*profiles.PROFILE_COLUMNS)


def stream_request_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve name requests from the current release as they arrive, deduplicating by request ID."""
    outputs = Outputs(spark, out_dir)
    release = get_or_train_release(spark, data_dir, outputs)
    predictions = predict_next(release.features, release.encoders, release.model)
    predictions = materialize(
        predictions.select("dba", "num_records", "prediction"), "predictions"
    )
    table = outputs.table(
        "answers", ["request_id"], precedence=[records.PRECEDENCE_COLUMN]
    )
    run_available_now(
        records.answer_request_stream(
            table, stream_table(spark, data_dir, "name_requests"), predictions
        )
    )
    return table.read().drop(records.PRECEDENCE_COLUMN)


def _maintain_running_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
) -> DataFrame:
    table = Outputs(spark, out_dir).table(aggregate_fn.__name__, key_cols)
    run_available_now(
        merge_into(
            table,
            aggregate_fn(stream_table(spark, data_dir, "inspections")),
            output_mode="update",
        )
    )
    return table.read()


def stream_restaurant_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each restaurant's running counts and latest violation for use in its next prediction."""
    return _maintain_running_totals(
        spark, data_dir, out_dir, totals.restaurant_totals, ["camis"]
    )


def stream_code_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each violation code's citywide count and decayed frequency."""
    return _maintain_running_totals(
        spark, data_dir, out_dir, totals.code_totals, ["violation_code"]
    )


def stream_monthly_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the critical rate per borough and calendar month, including late-arriving records."""
    return _maintain_running_totals(
        spark, data_dir, out_dir, totals.monthly_totals, totals.BOROUGH_MONTH
    )
