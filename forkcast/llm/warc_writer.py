"""Writer for WARC 1.1 web archives (ISO 28500)."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.frames import checkpoint_and_cleanup
from forkcast.operators.joins import lookup_join

CRLF = "\r\n"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"
# Standard profile URI for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to uncompressed archives in the new directory ``path``, one archive per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response, and its duplicates as revisits that refer to it and keep only their HTTP headers. All other pages are
    responses. Spark commits the files, so task retries do not duplicate output.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. A page with a null id is a response without ``WARC-Page-ID``. Duplicate rows produce duplicate
    records, and empty input produces a directory with no records.
    """
    payload = F.col("payload")
    page_id = F.col("page_id")
    original_id = F.col("original")
    df = pages.select(
        F.col(id_col).alias("page_id"),
        F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1(payload))
    by_digest = df.where(F.octet_length(payload) >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(page_id).alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    df = lookup_join(
        df,
        checkpoint_and_cleanup(originals.drop("copies"), "originals"),
        "digest",
        ["page_id", "url"],
    )

    is_revisit = F.coalesce(page_id != original_id, F.lit(False))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(payload))
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.coalesce(page_id.cast("string"), "url")),
        "WARC-Date": F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        PAGE_ID: page_id,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id.cast("string"))),
        REFERS_TO_PAGE_ID: F.when(is_revisit, original_id),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.octet_length(payload)),
    }
    records = df.select(F.concat(_format_header("WARC/1.1", warc_fields), block))
    records.write.text(path, compression="none", lineSep=CRLF + CRLF)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def _record_id(page_key: Column) -> Column:
    """Return a deterministic name-based UUID, so a revisit can compute the id of the record it refers to."""
    md5_hex = F.md5(F.concat(page_key, F.lit("/"), "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
