"""Strict JSON parsing of feed response bodies.

``from_json`` is unsuitable because it reformats unquoted numbers (``12.50`` becomes ``12.5``) and accepts a
top-level object or text after the closing bracket. Bodies are instead passed to a strict parser in Arrow batches.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forkcast.session import register_pickle_by_value

HTTP_OK = 200
BODY_BYTES_PER_BATCH = 4 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def few_bodies_at_once(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``BODY_BYTES_PER_BATCH`` for actions run inside the block.

    Parsing uses several times a batch's size in memory, and Spark's default batch holds thousands of bodies.
    A body that exceeds the limit is still passed intact.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, BODY_BYTES_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_page(
    body: str | None, number: Callable[[str], object] = str
) -> list[dict] | None:
    """Parse a body that is exactly one JSON array of objects. Return None for any other input.

    ``number`` is called with the original text of each numeric literal.
    """
    try:
        page = json.loads(
            body or "",
            parse_int=number,
            parse_float=number,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None
    return (
        page
        if isinstance(page, list) and all(isinstance(item, dict) for item in page)
        else None
    )


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str)
        else json.dumps(value)
    )


def _to_records(page: list[dict] | None, page_type: pa.ListType) -> pa.Array:
    try:
        return pa.array([page], page_type)
    except (pa.ArrowException, UnicodeError):
        # Booleans, nested values and unpaired surrogates are rare, so only their pages need per-value conversion.
        return pa.array(
            [[{key: _as_text(value) for key, value in item.items()} for item in page]],
            page_type,
        )


def page_records(body: Column, fields: Sequence[str]) -> Column:
    """Parse the page into an array of structs with ``fields`` as strings, or null if the body is malformed."""
    register_pickle_by_value()
    page_type = pa.list_(pa.struct([(field, pa.string()) for field in fields]))

    def decode(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_to_records(parse_page(text.as_py()), page_type) for text in bodies]
        )

    return F.arrow_udf(decode, from_arrow_type(page_type))(body)


def page_size(body: Column) -> Column:
    """Return the number of objects in the page, or null if the body is malformed."""
    register_pickle_by_value()

    def count_records(bodies: pa.Array) -> pa.Array:
        pages = (parse_page(text.as_py()) for text in bodies)
        return pa.array(
            [None if page is None else len(page) for page in pages], pa.int32()
        )

    return F.arrow_udf(count_records, "int")(body)


def page_keys(body: Column) -> Column:
    """Return a struct of the page's ``num_records`` and ``keys``, or null if the body is malformed.

    ``keys`` holds object counts grouped by JSON key and by whether the value is null or a string.
    """
    register_pickle_by_value()
    entry_type = pa.struct(
        {
            "json_key": pa.string(),
            "is_null": pa.bool_(),
            "is_text": pa.bool_(),
            "objects": pa.int64(),
        }
    )
    summary_type = pa.struct({"num_records": pa.int32(), "keys": pa.list_(entry_type)})

    def summarize(page: list[dict]) -> tuple:
        key_counts = Counter(
            (key, value is None, isinstance(value, str))
            for item in page
            for key, value in item.items()
        )
        return len(page), [
            (_as_text(key), *type_flags, count)
            for (key, *type_flags), count in key_counts.items()
        ]

    def count_keys(bodies: pa.Array) -> pa.Array:
        pages = (parse_page(text.as_py(), number=len) for text in bodies)
        return pa.array(
            [None if page is None else summarize(page) for page in pages], summary_type
        )

    return F.arrow_udf(count_keys, from_arrow_type(summary_type))(body)
