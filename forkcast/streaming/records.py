"""Streaming queries that maintain one row per record or request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forkcast.plans.changes import deciding_updates
from forkcast.plans.feed import (
    PAGE_KEY,
    bad_responses,
    counted_pages,
    decode_responses,
    summarize_decoded,
)
from forkcast.plans.live_history import (
    build_history,
    history_changes,
    select_history_records,
)
from forkcast.plans.serving import deduplicate_requests, match_requests, prediction_text
from forkcast.schemas import RECORD_FIELDS
from forkcast.sources.published import Table
from forkcast.streaming.sink import merge_into

PRECEDENCE_COLUMN = "seniority"


def ingest_pages(
    table: Table, error_table: Table, responses: DataFrame
) -> DataStreamWriter:
    """Upsert the records of each page's latest valid response into ``table``, and bad responses into ``error_table``.

    ``table`` is keyed by page, with ``response_id`` as its precedence column. An empty page is stored as a
    tombstone row with a null position, so it still supersedes an older response that arrives late.
    """

    def process_responses(decoded: DataFrame) -> DataFrame:
        summaries = summarize_decoded(decoded)
        error_table.merge(bad_responses(summaries))
        return decoded.join(counted_pages(summaries), "response_id", "left_semi")

    return merge_into(table, decode_responses(responses), process_responses)


def read_ingested_records(table: Table) -> DataFrame:
    return (
        table.read()
        .where(F.col("position").isNotNull())
        .select(*PAGE_KEY, "position", "response_id", *RECORD_FIELDS)
    )


def maintain_ledger(ledger: Table, updates: DataFrame) -> DataStreamWriter:
    """Merge possibly duplicated or out-of-order updates into a ledger that uses change order as its precedence."""
    return merge_into(ledger, updates, deciding_updates)


def maintain_history(table: Table, raw: DataFrame) -> DataStreamWriter:
    """Upsert each record's history into ``table``, keyed by ``row_id``. Late records correct subsequent rows."""

    def compute_history_upserts(records: DataFrame) -> DataFrame:
        if not table.exists():
            return build_history(records)
        return history_changes(table.read(around=records), records).drop("change")

    return merge_into(table, select_history_records(raw), compute_history_upserts)


def answer_request_stream(
    table: Table, requests: DataFrame, predictions: DataFrame
) -> DataStreamWriter:
    """Look up each request in the stored ``predictions`` and merge the response into ``table`` by ``request_id``.

    Duplicate requests can arrive arbitrarily far apart. The table's precedence column, ``PRECEDENCE_COLUMN``,
    gives first-write-wins semantics, so the stream needs no deduplication state.
    """

    def build_responses(batch_df: DataFrame) -> DataFrame:
        text = prediction_text(F.col("prediction")).alias("prediction_text")
        precedence = (
            F.lit(-1 - table.last_batch() if table.exists() else 0)
            .cast("bigint")
            .alias(PRECEDENCE_COLUMN)
        )
        matched = match_requests(deduplicate_requests(batch_df), predictions)
        return matched.select(
            "request_id", "dba_input", "num_records", text, precedence
        )

    return merge_into(table, requests, build_responses)
