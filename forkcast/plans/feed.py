"""Extract records from the response log of a paginated download.

A response is valid if it has status 200 and its body is a single JSON array of objects. Valid responses are
deduplicated per page, keeping the latest. A pull is complete if its deduplicated pages are contiguous from offset 0
to an empty page. These checks run on one small summary row per response; bodies are decoded once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join
from forkcast.operators.profiles import get_latest_records
from forkcast.operators.running import HistoryWindow
from forkcast.schemas import RECORD_FIELDS
from forkcast.scratch import materialize
from forkcast.sources.pages import (
    HTTP_OK,
    few_bodies_at_once,
    page_keys,
    page_records,
    page_size,
)

PAGE_KEY = ["pull_id", "page_offset"]
_RESPONSE_COLUMNS = ["response_id", *PAGE_KEY, "page_limit", "status_code"]
_RESPONSE_KEY = ["pull_id", "response_id"]


def _successful_body() -> Column:
    return F.when(F.col("status_code") == HTTP_OK, F.col("body"))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's metadata and ``num_records``, which is null for invalid responses."""
    return responses.select(
        *_RESPONSE_COLUMNS, page_size(_successful_body()).alias("num_records")
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its ``position`` and the response summary.

    An invalid response or an empty page produces one row with a null position.
    """
    pages = responses.select(
        *_RESPONSE_COLUMNS,
        page_records(_successful_body(), RECORD_FIELDS).alias("records")
    )
    num_records = F.array_size("records").alias("num_records")
    exploded = pages.select(*_RESPONSE_COLUMNS, num_records, "records").select(
        *_RESPONSE_COLUMNS,
        "num_records",
        F.posexplode_outer("records").alias("position", "record")
    )
    return exploded.select(*_RESPONSE_COLUMNS, "num_records", "position", "record.*")


def summarize_decoded(decoded: DataFrame) -> DataFrame:
    """Return the same summary as ``summarize_responses`` from already decoded responses."""
    return decoded.where(F.col("position").isNull() | (F.col("position") == 0)).select(
        *_RESPONSE_COLUMNS, "num_records"
    )


def bad_responses(summaries: DataFrame) -> DataFrame:
    """Return the invalid responses, with ``fault`` set to 'malformed' for status 200 and 'failed' otherwise."""
    error_type = F.when(F.col("status_code") == HTTP_OK, "malformed").otherwise(
        "failed"
    )
    return summaries.where(F.col("num_records").isNull()).select(
        *_RESPONSE_COLUMNS, error_type.alias("fault")
    )


def counted_pages(summaries: DataFrame) -> DataFrame:
    return get_latest_records(
        summaries.where(F.col("num_records").isNotNull()), PAGE_KEY, "response_id"
    )


def taken_pages(summaries: DataFrame) -> DataFrame:
    """Return each pull's deduplicated pages up to and including its first empty page.

    ``follows`` is true if a page starts where the previous one ended, or at offset 0 for the first page.
    """
    pages = materialize(counted_pages(summaries), "counted-pages")
    offset = F.col("page_offset")
    window = HistoryWindow(pages, "pull_id", "page_offset")
    flagged = window.attach(
        {
            "follows": offset
            == F.coalesce(window.previous(offset + F.col("page_limit")), F.lit(0)),
            "past_the_end": window.sum((F.col("num_records") == 0).cast("int")) > 0,
        }
    )
    return flagged.where(~F.col("past_the_end")).drop("past_the_end")


def audit_pulls(summaries: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per pull, with a ``complete`` flag and its response, page and record counts."""
    response_stats = summaries.groupBy("pull_id").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("num_records").isNull()).alias("bad_responses"),
    )
    page_stats = pages.groupBy("pull_id").agg(
        (F.bool_and("follows") & (F.min("num_records") == 0)).alias("complete"),
        F.count("*").alias("pages"),
        F.sum("num_records").alias("records"),
    )
    audit = response_stats.join(page_stats, "pull_id", "left").na.fill(
        {"complete": False, "pages": 0, "records": 0}
    )
    return audit.select(
        "pull_id", "complete", "responses", "bad_responses", "pages", "records"
    )


def filter_usable_pages(pages: DataFrame, audit: DataFrame) -> DataFrame:
    """Filter the output of ``taken_pages`` to complete pulls."""
    return lookup_join(
        pages,
        audit.where("complete").select("pull_id"),
        "pull_id",
        "page_offset",
        "left_semi",
    )


def number_records(decoded: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the records in ``pages`` with a consecutive ``row_id``, ordered by pull, offset and position.

    Only the pages are sorted; a record's ID is its page's first row ID plus its position. Records are not
    shuffled as long as the table of first row IDs is small enough to broadcast.
    """
    window = HistoryWindow(pages, [], PAGE_KEY)
    page_starts = window.attach(
        {"first_row_id": window.sum(F.col("num_records"))}
    ).select(*_RESPONSE_KEY, "first_row_id")
    row_id = F.col("first_row_id") + F.col("position")
    record_rows = decoded.where(F.col("position").isNotNull())
    records = lookup_join(
        record_rows,
        materialize(page_starts, "page-starts"),
        _RESPONSE_KEY,
        "position",
        "inner",
    )
    return records.select(row_id.alias("row_id"), *PAGE_KEY, "position", *RECORD_FIELDS)


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Count occurrences, nulls and unquoted values for each JSON key in the usable pages.

    A single parse both validates a page and counts its keys, so every usable page is included in the counts.
    """
    pages = responses.select(
        *_RESPONSE_COLUMNS, page_keys(_successful_body()).alias("page")
    )
    with few_bodies_at_once(responses.sparkSession):
        parsed = materialize(pages.select(*_RESPONSE_COLUMNS, "page.*"), "page-keys")
    candidate_pages = materialize(taken_pages(parsed.drop("keys")), "taken-pages")
    usable_pages = filter_usable_pages(
        candidate_pages, materialize(audit_pulls(parsed, candidate_pages), "audit")
    )

    def count_objects_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("objects")).otherwise(0))

    return (
        parsed.join(usable_pages.select(*_RESPONSE_KEY), _RESPONSE_KEY, "left_semi")
        .select(F.inline("keys"))
        .groupBy("json_key")
        .agg(
            F.sum("objects").alias("num_objects"),
            count_objects_if(F.col("is_null")).alias("num_nulls"),
            count_objects_if(~F.col("is_null") & ~F.col("is_text")).alias(
                "num_unquoted"
            ),
        )
        .withColumn("declared", F.col("json_key").isin(*RECORD_FIELDS))
    )
