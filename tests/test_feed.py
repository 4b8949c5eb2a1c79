"""Tests for the paginated feed. All response bodies, including the malformed ones, are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from forkcast.jobs.feed import download_feed, ingest
from forkcast.plans.feed import profile_json_keys
from forkcast.schemas import TABLE_SCHEMAS
from forkcast.sources.download import (
    PULLS_PER_CYCLE,
    DownloadError,
    PagedFeed,
    UrlFetcher,
    read_paged_json,
)
from forkcast.sources.pages import parse_page, page_records
from forkcast.sources.published import Outputs
from tests.samples import START
from tests.support import rows


def responses(spark, *entries):
    """Build a ``feed_pages`` DataFrame from (pull_id, offset, status, body) tuples, with a page size of two."""
    data = [
        (i, pull_id, offset, 2, START, status, body)
        for i, (pull_id, offset, status, body) in enumerate(entries)
    ]
    return spark.createDataFrame(data, TABLE_SCHEMAS["feed_pages"])


def page(*ids):
    return json.dumps([{"camis": str(camis)} for camis in ids])


INVALID_JSON = [
    None,
    "",
    " ",
    "[{}",
    "[{},]",
    "[] x",
    "[][]",
    "[{'a': 1}]",
    '[{"a": NaN}]',
]
WRONG_SHAPE_JSON = ["{}", "null", "[null]", "[1]", "[[]]"]


@pytest.mark.parametrize("body", INVALID_JSON + WRONG_SHAPE_JSON)
def test_parse_page_requires_single_json_array_of_objects(body):
    assert parse_page(body) is None


def test_page_records_preserves_original_value_text(spark):
    bodies = [
        r'[{"a": 12.50}, {"a": 1e1}, {"a": -0}, {"a": " é\n"}, {"a": null}, {"A": "x"}, {}]',
        r'[{"a": true}, {"a": 1.0}, {"a": "\ud800"}]',
        " [ ]\n",
    ]
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    decoded = [
        row[0] for row in df.select(page_records(F.col("body"), ["a"])["a"]).collect()
    ]
    assert decoded == [
        ["12.50", "1e1", "-0", " é\n", None, None, None],
        ["true", "1.0", "?"],
        [],
    ]


def test_ingests_only_complete_pulls(spark, tmp_path):
    responses_df = responses(
        spark,
        *[
            (1, 0, 200, page(90, 91)),
            (1, 0, 200, page(1, 2)),
            (1, 0, 500, "[]"),
            (1, 2, 200, page(3)),
        ],
        *[(1, 4, 200, "[]"), (1, 6, 200, page(92))],
        *[(2, 0, 200, page(93, 94)), (2, 4, 200, "[]")],
        *[(3, 0, 200, page(95)), (3, 2, 200, "[")],
        (4, 2, 200, "[]"),
        (5, 0, None, None),
        (6, 0, 200, "[]"),
        *[(7, 0, 200, page(4, 4)), (7, 2, 200, "[]")],
    )
    outputs = Outputs(spark, str(tmp_path))
    assert rows(ingest(responses_df, outputs).select("row_id", "camis")) == list(
        enumerate("12344")
    )
    assert rows(outputs.table("pull_audit").read()) == [
        (1, True, 6, 1, 3, 3),
        (2, False, 2, 0, 2, 2),
        (3, False, 2, 1, 1, 1),
        (4, False, 1, 0, 1, 0),
        (5, False, 1, 1, 0, 0),
        (6, True, 1, 0, 1, 0),
        (7, True, 2, 0, 2, 2),
    ]
    bad_responses_df = outputs.table("bad_responses").read().select("pull_id", "fault")
    assert rows(bad_responses_df) == [(1, "failed"), (3, "malformed"), (5, "failed")]


def test_key_profile_distinguishes_nulls_and_unquoted_values_from_strings(spark):
    body = r'[{"score": 1, "a": {}}, {"score": "1", "a": "null"}, {"score": null, "Score": "x", "Score": "y"}]'
    responses_df = responses(spark, (1, 0, 200, body), (1, 2, 200, "[]"))
    assert rows(profile_json_keys(responses_df)) == [
        ("Score", 1, 0, 0, False),
        ("a", 2, 0, 1, False),
        ("score", 3, 1, 1, True),
    ]


def test_key_profile_counts_every_ingested_page(spark):
    duplicate_key = '[{"camis":"1"},{"camis":"2","x":{"a":1,"a":2}}]'
    long_number = f'[{{"x":{"9" * 5000}}}]'
    responses_df = responses(
        spark,
        (1, 0, 200, duplicate_key),
        (1, 2, 200, long_number),
        (1, 4, 200, "[]"),
        (1, 4, 200, "["),
    )
    assert rows(profile_json_keys(responses_df)) == [
        ("camis", 2, 0, 0, True),
        ("x", 2, 0, 2, False),
    ]


def make_file_fetcher(feed_dir, pages):
    feed_dir.mkdir()
    for page_number, body in pages.items():
        (feed_dir / f"{2 * page_number}-2.json").write_text(body)
    return UrlFetcher(f"{feed_dir.as_uri()}/{{offset}}-{{limit}}.json")


def test_download_retries_failed_pages_and_stops_at_empty_page(spark, tmp_path):
    fetch = make_file_fetcher(
        tmp_path / "feed",
        {**{n: page(2 * n, 2 * n + 1) for n in range(5)}, 5: page(10), 6: "[]"},
    )
    failures = {2: [(200, '[{"camis": '), (503, None)], 8: [(None, None)]}

    def flaky_fetch(offset, limit):
        return failures[offset].pop() if failures.get(offset) else fetch(offset, limit)

    records = download_feed(
        spark,
        PagedFeed(flaky_fetch, page_size=2, connections=2, backoff_seconds=0),
        str(tmp_path),
    )
    assert rows(records.select("row_id", "camis")) == [(i, str(i)) for i in range(11)]
    bad_responses_df = Outputs(spark, str(tmp_path)).table("bad_responses").read()
    assert rows(bad_responses_df.select("page_offset", "fault")) == [
        (2, "failed"),
        (2, "malformed"),
        (8, "failed"),
    ]


def test_download_with_missing_page_raises_and_publishes_nothing(spark, tmp_path):
    fetch = make_file_fetcher(tmp_path / "feed", {0: page(0, 1), 2: "[]"})
    with pytest.raises(DownloadError, match="offset 2"):
        download_feed(
            spark,
            PagedFeed(fetch, page_size=2, connections=3, backoff_seconds=0),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_pulls_with_large_ids_download_without_collisions(spark, tmp_path):
    def download_pull(pull_id, camis):
        fetch = make_file_fetcher(tmp_path / f"feed-{camis}", {0: page(camis), 1: "[]"})
        return read_paged_json(
            spark,
            PagedFeed(fetch, page_size=2, connections=2, backoff_seconds=0),
            pull_id,
        )

    first_id = 10**12
    second_id = 10**12 + PULLS_PER_CYCLE
    records = ingest(
        download_pull(first_id, 7).union(download_pull(second_id, 8)),
        Outputs(spark, str(tmp_path / "out")),
    )
    assert rows(records.select("row_id", "pull_id", "camis")) == [
        (0, first_id, "7"),
        (1, second_id, "8"),
    ]


def test_ingest_limits_arrow_batch_size_for_parsing(spark, tmp_path, monkeypatch):
    @F.arrow_udf("string")
    def check_batch_size(bodies):
        if bodies.nbytes > 8_000_000:
            raise MemoryError(f"A batch of {bodies.nbytes} bytes")
        return bodies

    monkeypatch.setattr(
        "forkcast.plans.feed.page_records",
        lambda body, fields: page_records(check_batch_size(body), fields),
    )
    responses_df = responses(
        spark, *[(1, 2 * n, 200, page(n)) for n in range(20)], (1, 40, 200, "[]")
    )
    responses_df.withColumn("body", F.rpad("body", 1_000_000, " ")).coalesce(
        1
    ).write.parquet(f"{tmp_path}/log")
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert (
        ingest(
            spark.read.parquet(f"{tmp_path}/log"), Outputs(spark, f"{tmp_path}/out")
        ).count()
        == 20
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
