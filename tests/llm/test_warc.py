import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from forkcast.llm import jobs
from forkcast.llm.expected import ARCHIVED_PAGES_SQL
from forkcast.llm.warc_reader import read_warc
from forkcast.llm.warc_writer import write_warc
from tests.llm.support import EDGE_CASE_TEXTS, run_sql, table, with_clashing_columns
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("split_bytes", [7, 150, 10**6])
def test_records_nested_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    # Synthetic payloads that look like records: valid sequences, one ending with its outer record, and malformed ones.
    blocks = [
        b"plain",
        record(b"a") + record(b"b") + record(record(b"c")),
        b"text\r\n\r\n" + record(b"leads into the true chain")[:-4],
        b"",
        b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n\xff\x00",
        b"WARC/1.0\r\n" * 30,
        b"last",
    ]
    (tmp_path / "one archive.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "two.warc").write_bytes(record(b"alone"))
    (tmp_path / "void.warc").write_bytes(b"")
    records = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("file", "offset").collect()
    )
    assert [row.payload for row in records] == [*blocks, b"alone"]
    assert (
        records[1].offset == len(record(b"plain"))
        and records[1].headers["warc-type"] == "resource"
    )


@pytest.mark.parametrize(
    "damage", [b"junk" + record(b"lost"), record(b"cut off" * 40)[:-100]]
)
def test_raises_on_corrupt_or_truncated_record(spark, tmp_path, damage):
    # The corrupt data is synthetic.
    (tmp_path / "damaged.warc").write_bytes(record(b"good") + damage)
    with pytest.raises(
        PythonException, match=f"no whole record at offset {len(record(b'good'))}"
    ):
        read_warc(spark, str(tmp_path), 50).collect()


@pytest.mark.parametrize("split_bytes", [400, 10**6])
def test_gzip_members_nested_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    # A synthetic archive containing a nested archive, stored without compression.
    nested_archive = (
        b"".join(gzip.compress(record(block)) for block in (b"a", b"b")) * 9
    )
    blocks = [
        b"plain " * 50_000,
        nested_archive,
        b"",
        random.Random(0).randbytes(40_000) + nested_archive,
        b"\x1f\x8b\x08" * 50,
        b"last",
    ]
    archive = b"".join(
        gzip.compress(record(block), 0 if index else 9)
        for index, block in enumerate(blocks)
    )
    assert nested_archive in archive
    (tmp_path / "crawl.warc.gz").write_bytes(archive)
    (tmp_path / "plain.warc").write_bytes(record(nested_archive))
    records = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("file", "offset").collect()
    )
    assert [row.payload for row in records] == [*blocks, nested_archive]


@pytest.mark.parametrize("records, cut", [(2, None), (1, -3)])
def test_gzip_member_must_contain_exactly_one_complete_record(
    spark, tmp_path, records, cut
):
    # The corrupt data is synthetic.
    valid_member = gzip.compress(record(b"good"))
    corrupt_member = gzip.compress(record(b"lost") * records)[:cut]
    (tmp_path / "damaged.warc.gz").write_bytes(valid_member + corrupt_member)
    with pytest.raises(
        PythonException, match=f"no whole record at offset {len(valid_member)}"
    ):
        read_warc(spark, str(tmp_path)).collect()


def test_round_trip_preserves_pages_and_writes_large_duplicates_as_revisits(
    spark, tmp_path, as_if_large
):
    large, small = "é" * 500, "x" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        None,
        small,
        small,
        record(b"inner").decode() * 30,
        "long " * 400_000,
        *[large] * 100,
    ]
    pages = [
        (n, f"http://example.org/{n}\r\n\r\n" if n else None, html)
        for n, html in enumerate(htmls)
    ]
    pages += [pages[-2], (None, "http://example.org/", large)]
    with_clashing_columns(table(spark, pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id not in (None, len(htmls) - 1)
        type_and_reference = (
            ("revisit", len(htmls) - 1) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    result = jobs.archive_round_trip(spark, str(tmp_path), f"{tmp_path}/archives")
    assert sorted(rows(result), key=str) == sorted(
        (build_expected_row(page_id, html) for page_id, _, html in pages), key=str
    )

    records = read_warc(spark, f"{tmp_path}/archives", 300_000).collect()
    payloads = {row.headers["warc-record-id"]: row.payload for row in records}
    revisits = [row for row in records if row.headers["warc-type"] == "revisit"]
    assert {
        (row.payload, payloads[row.headers["warc-refers-to"]]) for row in revisits
    } == {(b"", large.encode())}


def test_empty_table_writes_no_records(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), f"{tmp_path}/archives")
    assert read_warc(spark, f"{tmp_path}/archives").collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.archive_round_trip(spark, data_dir), run_sql(data_dir, ARCHIVED_PAGES_SQL)
    )
