"""Download a paginated feed on the executors into a log with one row per response."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkcast.schemas import TABLE_SCHEMAS
from forkcast.scratch import scratch_path
from forkcast.session import register_pickle_by_value
from forkcast.sources.pages import HTTP_OK, parse_page

RESPONSE_IDS_PER_PULL = 10**10
# Response IDs wrap around after this many pulls to avoid bigint overflow for any pull ID.
PULLS_PER_CYCLE = 2**63 // RESPONSE_IDS_PER_PULL
RESPONSE_SCHEMA = f"{TABLE_SCHEMAS['feed_pages']}, num_records int, gave_up boolean"

PageFetcher = Callable[[int, int], tuple[int | None, str | None]]
"""Takes an offset and a limit; returns the status code and body, or ``(None, None)`` on a connection error."""


class DownloadError(RuntimeError):
    """Raised when a page cannot be fetched, leaving the download incomplete."""


@dataclass(frozen=True)
class UrlFetcher:
    """Fetches a page from a URL ``template`` with ``{offset}`` and ``{limit}`` placeholders.

    The URL should specify a stable sort order, as in ``...?$order=:id&$limit={limit}&$offset={offset}``;
    otherwise pages can overlap.
    """

    template: str
    timeout_seconds: float = 120.0

    def __call__(self, offset: int, limit: int) -> tuple[int | None, str | None]:
        url = self.template.format(offset=offset, limit=limit)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or HTTP_OK, response.read().decode(
                    errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class PagedFeed:
    """A feed with its pagination, concurrency and retry settings."""

    fetch: PageFetcher
    page_size: int = 50_000
    connections: int = 8
    tries: int = 4
    backoff_seconds: float = 1.0

    def responses(self, pull_id: int, page: int) -> Iterator[dict]:
        """Fetch one page, retrying failed or malformed responses with exponential backoff. Yield every attempt."""
        for attempt in range(self.tries):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.fetch(page * self.page_size, self.page_size)
            records = parse_page(body) if status == HTTP_OK else None
            yield {
                "response_id": pull_id % PULLS_PER_CYCLE * RESPONSE_IDS_PER_PULL
                + page * self.tries
                + attempt,
                "pull_id": pull_id,
                "page_offset": page * self.page_size,
                "page_limit": self.page_size,
                "fetched_at": datetime.now(timezone.utc),
                "status_code": status,
                "body": body,
                "num_records": None if records is None else len(records),
                "gave_up": records is None and attempt + 1 == self.tries,
            }
            if records is not None:
                return


def read_paged_json(
    spark: SparkSession, feed: PagedFeed, pull_id: int = 0
) -> DataFrame:
    """Fetch pages from offset 0 to the first empty page, and return all responses in the ``feed_pages`` schema.

    The feed length is not known in advance, so pages are requested in batches that double in size.
    Each batch is written to storage as it completes, so later failures never cause Spark to refetch its pages.
    """
    register_pickle_by_value()
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in [page for batch in batches for page in batch["id"].to_pylist()]:
            responses = list(feed.responses(pull_id, page))
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)
            if not responses[-1]["num_records"]:
                return

    batch_paths, start, stop = [], 0, feed.connections
    while True:
        batch_paths.append(scratch_path(spark, "wave"))
        spark.range(start, stop, 1, feed.connections).mapInArrow(
            fetch_pages, schema
        ).write.parquet(batch_paths[-1])
        if _contains_last_page(spark.read.schema(schema).parquet(batch_paths[-1])):
            return spark.read.schema(TABLE_SCHEMAS["feed_pages"]).parquet(*batch_paths)
        start, stop = stop, 2 * stop


def _contains_last_page(responses: DataFrame) -> bool:
    conditions = (F.col("num_records") == 0, F.col("gave_up"))
    end_offset, failed_offset = responses.agg(
        *(F.min(F.when(condition, F.col("page_offset"))) for condition in conditions)
    ).first()
    if failed_offset is not None and (end_offset is None or failed_offset < end_offset):
        raise DownloadError(
            f"Every try at the page with offset {failed_offset} failed."
        )
    return end_offset is not None
