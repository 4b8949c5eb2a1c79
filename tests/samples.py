"""Sample test data. All restaurants, records and malformed strings are synthetic."""

import json
import random
import uuid
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forkcast.models import catalog
from forkcast.schemas import RECORD_FIELDS, TABLE_SCHEMAS

CITED = "Violations were cited."
CLOSED = "Establishment closed."
CLEAR = "No violations were recorded."
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

# The default learners, with ensembles scaled down for a few hundred rows.
SMALL_LEARNERS = {
    **catalog.CANDIDATES,
    "random_forest": replace(catalog.RANDOM_FOREST, trees=12),
    "gradient_boosting": replace(catalog.GRADIENT_BOOSTING, rounds=20),
    "deep_boosting": replace(
        catalog.DEEP_BOOSTING,
        rounds=12,
        rules=replace(catalog.DEEP_BOOSTING.rules, max_depth=5),
    ),
}


def ten_records(spark: SparkSession) -> DataFrame:
    """Return ten inspection records, few enough to compute expected results by hand."""
    records = [
        (
            "100",
            "ALPHA",
            "East",
            "11101",
            "Thai",
            "2022-01-10",
            CITED,
            "04L",
            "Critical",
            "12",
            "A",
        ),
        (
            "100",
            "ALPHA",
            "East",
            "11101",
            "Thai",
            "2022-01-10",
            CITED,
            "10F",
            "Not Critical",
            "12",
            "A",
        ),
        (
            "200",
            " BETA ",
            "Bay",
            "10451",
            "Pizza",
            "2022-03-05",
            CITED,
            "04L",
            "Critical",
            "27",
            "B",
        ),
        (
            "100",
            "ALPHA",
            "East",
            "11101",
            "Thai",
            "2022-06-01",
            CLOSED,
            "04L",
            "Critical",
            "40",
            "C",
        ),
        (
            "200",
            "BETA",
            "Bay",
            "10451",
            "Pizza",
            "2022-09-09",
            CLEAR,
            None,
            "Not Applicable",
            "0",
            "A",
        ),
        (
            "300",
            "BETA",
            "East",
            "11101",
            "Pizza",
            "2023-02-02",
            CITED,
            "10F",
            "Not Critical",
            "20",
            "B",
        ),
        (
            "100",
            "ALPHA",
            "East",
            "11101",
            "Thai",
            "2023-04-20",
            CITED,
            "02G",
            "Critical",
            None,
            "C",
        ),
        (
            "200",
            "BETA",
            "Bay",
            "10451",
            "Pizza",
            "2023-05-15",
            CITED,
            "10F",
            "Not Critical",
            "x",
            "B",
        ),
        (
            "400",
            None,
            "0",
            None,
            None,
            "1900-01-01",
            None,
            None,
            "Not Applicable",
            None,
            None,
        ),
        (
            "300",
            "BETA",
            "East",
            "11101",
            "Pizza",
            "2023-08-30",
            CITED,
            "02G",
            "Critical",
            None,
            "G",
        ),
    ]
    rows = [
        (row_id, *row[:5], f"{row[5]}T00:00:00.000", *row[6:])
        for row_id, row in enumerate(records, start=1)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["inspections"])


EDGE_CASE_NAMES = (
    "Mixed Case",
    'A "B", C\\',
    "TWO\r\nLINES",
    "STRASSE",
    "Straße",
    "ＮＯ１",
    "🍜 BAR",
    "007",
    "N/A",
    "OH" * 600,
)
EDGE_CASE_SCORES = (
    "12.5",
    "-1",
    "1e1",
    "007",
    ".5",
    "5.",
    "+9",
    "1e999",
    "12d",
    "1_0",
    "Infinity",
    "0x10",
    "１２",
)
EDGE_CASE_DATES = (
    "1900-01-01T00:00:00.000",
    "2023-03-12T02:30:00.000",
    "2023-02-29T00:00:00.000",
    "2023-01-01T24:00:00.000",
    "2023-01-01T00:00:00.000Z",
    "2023-01-01",
)


def _random_record(rng: random.Random) -> dict:
    """Generate a record from a skewed distribution: about a third share one restaurant, and a third one date."""
    restaurant = 0 if rng.random() < 0.34 else rng.randrange(1, 120)
    day = datetime(2021, 1, 1) + timedelta(
        days=400 if rng.random() < 0.34 else rng.randrange(0, 1400, 7)
    )
    score = rng.randrange(45)
    is_critical = rng.random() < 0.2 + score / 55
    record = {
        "camis": str(95 + restaurant),
        "dba": (
            EDGE_CASE_NAMES[restaurant - 1]
            if 0 < restaurant <= len(EDGE_CASE_NAMES)
            else f"DINER {restaurant % 70}"
        ),
        "boro": rng.choice(("East", "east", "Bay", "0")),
        "zipcode": f"{restaurant % 9:05d}",
        "cuisine_description": rng.choice(("Thai", "Pizza", "Café")),
        "inspection_date": (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.05
            else f"{day.isoformat()}.000"
        ),
        "action": rng.choice((CITED, CITED, CLOSED, CLEAR, CITED.upper())),
        "violation_code": "04L" if rng.random() < 0.34 else f"{rng.randrange(12):02d}F",
        "critical_flag": (
            "Critical"
            if is_critical
            else rng.choice(("Not Critical",) * 6 + ("Not Applicable", "critical"))
        ),
        "score": rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.1 else str(score),
        "grade": rng.choice(("A", "B", "C", "N", "Z", "P", "G", None)),
    }
    for field in RECORD_FIELDS:
        if rng.random() < 0.06:
            padded = [
                f"{pad}{record[field]}{pad}"
                for pad in (" ", "\t", "\r\n", "\u00a0", "\u3000")
            ]
            record[field] = rng.choice(
                (None, None, None, "", "nan", "NaN", " nan", *padded)
            )
    return record


def _random_updates(rng: random.Random) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "row_id": rng.choice((3 * rng.randrange(150), 9000 + rng.randrange(80), 6)),
            "changed_at": START + timedelta(days=rng.randrange(4)),
            "withdrawn": rng.random() < 0.2,
            **_random_record(rng),
            **rng.choice(
                (
                    {},
                    {},
                    {"dba": "AARDVARK"},
                    {"inspection_date": "2025-01-02T00:00:00.000"},
                )
            ),
        }
        for update_id in range(300)
    ]
    return rng.sample(updates + updates[:30], 330)


def _random_responses(rng: random.Random) -> list[dict]:
    """Generate feed responses, skewed so that one pull has about a third of all pages."""
    failures = (
        (500, "[]"),
        (None, None),
        (200, ""),
        (200, '[{"camis": "1"'),
        (200, '{"error": true}'),
        (200, "[1]"),
    )
    responses = []
    for pull_id in range(40):
        num_pages = 60 if pull_id == 0 else rng.randrange(4)
        for page in range(num_pages + rng.choice((1, 1, 2))):
            attempts = [rng.choice(failures)] * rng.choice((0, 0, 1))
            for _ in range(
                rng.choice((1, 1, 1, 2)) if pull_id == 0 or rng.random() < 0.9 else 0
            ):
                page_size = 0 if page == num_pages else 5
                records = [
                    {**_random_record(rng), "extra/key": rng.choice((1, None, "x"))}
                    for _ in range(page_size)
                ]
                attempts.append(
                    (200, json.dumps(records, indent=rng.choice((None, 1))))
                )
            metadata = {
                "pull_id": pull_id,
                "page_offset": 5 * page,
                "page_limit": 5,
                "fetched_at": START,
            }
            for status, body in rng.sample(attempts, len(attempts)):
                responses.append(
                    {
                        "response_id": len(responses),
                        **metadata,
                        "status_code": status,
                        "body": body,
                    }
                )
    return rng.sample(responses, len(responses))


def _random_requests(rng: random.Random) -> list[dict]:
    queries = (
        *EDGE_CASE_NAMES,
        None,
        "",
        " diner 3",
        "diner",
        "iner 1",
        "%",
        ".*.*",
        "oh" * 40,
        "ohohoho",
        "nowhere",
    )
    requests = [
        {
            "request_id": request_id,
            "dba": rng.choice(
                ("diner 0", f"Diner {rng.randrange(80)}", rng.choice(queries))
            ),
            "requested_at": START,
        }
        for request_id in range(400)
    ]
    return rng.sample(requests + requests[:40], 440)


@cache
def awkward_tables() -> dict[str, pa.Table]:
    """Build small, heavily skewed versions of all five input tables, with many edge-case values."""
    rng = random.Random(7)
    records = [_random_record(rng) for _ in range(1100)]
    records += [records[0]] * 100
    responses = pa.Table.from_pylist(_random_responses(rng))
    int32_columns = ("page_limit", "status_code")
    fields = [
        field.with_type(pa.int32()) if field.name in int32_columns else field
        for field in responses.schema
    ]
    return {
        "inspections": pa.Table.from_pylist(
            [{"row_id": 3 * i, **record} for i, record in enumerate(records)]
        ),
        "inspection_updates": pa.Table.from_pylist(_random_updates(rng)),
        "feed_pages": responses.cast(pa.schema(fields)),
        "name_requests": pa.Table.from_pylist(_random_requests(rng)),
        "borough_shapes": pa.table(
            {
                "boro_name": ["East", "Bay", "Marsh"],
                "geometry": [b"\x01", b"\x02", b"\x03"],
            }
        ),
    }


def add_file(data_dir: Path, table_name: str, data: pa.Table) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(data, table_dir / f"part-{uuid.uuid4().hex}.parquet")
