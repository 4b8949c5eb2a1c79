"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.texts import slices
from forkcast.scratch import materialize
from forkcast.session import register_pickle_by_value

Built = TypeVar("Built")

ROW_COL = "row"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 * BATCH_BYTES
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in one struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias(ROW_COL),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the columns nested by ``wrap`` and append ``new_cols``, replacing any with the same name."""
    replaced_names = {name.lower() for name in new_cols}
    original_cols = [
        F.col(ROW_COL)[name].alias(name)
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *original_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def non_null_utf8(col_name: str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name)), F.lit(""))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable immediate shuffle file cleanup for queries that finish inside the block."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def checkpoint_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and delete its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


def configure_python_tasks(spark: SparkSession) -> None:
    """Configure the session for Python tasks, setting a small Arrow batch size unless a limit is already set.

    Small batches limit memory use: each text batch is copied several times, inside and outside the JVM, and the
    data derived from it is larger still.
    """
    register_pickle_by_value()
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that is evaluated once per row, however often its result is referenced."""
    configure_python_tasks(SparkSession.active())
    # Spark would re-evaluate a deterministic UDF for each filter on its result.
    return F.arrow_udf(func, return_type).asNondeterministic()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    return_type: str,
    at_once: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in batches of about ``at_once`` bytes.

    A text is never split across batches. Nulls are treated as empty strings.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice].cast(pa.string()))
                for batch_slice in slices(texts, at_once)
            ]
        )

    return make_arrow_udf(apply_in_batches, return_type)(non_null_utf8(text_col))


def broadcast_per_worker(
    spark: SparkSession, payload: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast ``payload`` and return a getter that builds ``factory(payload)`` once per Python worker.

    The size of ``payload`` must not depend on the input data.
    """
    broadcast_var = spark.sparkContext.broadcast({"parts": payload})

    def get_or_create() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["parts"])
        return cache["built"]

    return get_or_create
