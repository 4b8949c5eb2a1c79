"""Detect hot keys that are too large for one task and split them into slices.

Detection uses a hash-based sample whose size scales with the number of tasks, up to a fixed bound.
The sample only affects how work is distributed, never the results.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forkcast.functions.numbers import deterministic_uniform
from forkcast.operators.columns import ColumnNames, as_list
from forkcast.session import get_parallelism, get_setting

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16
MAX_SLICES = 32_768
# A hard cap on the number of boundaries collected or broadcast. Sampling noise alone cannot reach it.
MAX_SLICE_BOUNDARIES = 2 * MAX_SLICES
# Approximate maximum rows sorted per task, to avoid spilling even if the session has few shuffle partitions.
TASK_ROWS = 1_000_000


def estimate_sort_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return the partition count needed to sort ``num_rows`` in memory, or None if the session's is enough."""
    num_partitions = math.ceil(num_rows / TASK_ROWS)
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def can_reuse_shuffle(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a window or join can reuse a shuffle by ``keys``.

    Spark normalizes floating-point keys, which forces another shuffle.
    """
    return bool(keys) and not any(
        re.search(r"\b(float|double)\b", dtype) for _, dtype in df.select(*keys).dtypes
    )


def _slice_sample(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str], num_rows: int
) -> DataFrame:
    """Return a deterministic sample of the columns, in which ``SAMPLES_PER_SLICE`` rows represent one slice."""
    spark = df.sparkSession
    num_slices = min(
        SLICES_PER_TASK * max(get_parallelism(spark), num_rows / TASK_ROWS), MAX_SLICES
    )
    # Small keys are not split, but a global ordering (no keys) is split even when the table is small.
    min_rows = get_setting(spark, "minSliceRows") if keys else SAMPLES_PER_SLICE
    slice_rows = max(min_rows, num_rows / num_slices)
    cols = [*keys, *extra_cols]
    return df.select(*cols).where(
        deterministic_uniform(F.struct(*cols), 0, "slices")
        < SAMPLES_PER_SLICE / slice_rows
    )


def find_hot_keys(
    df: DataFrame, keys: ColumnNames, id_cols: ColumnNames, num_rows: int | None = None
) -> DataFrame:
    """Return up to ``MAX_SLICES`` keys that span more than one slice, with their ``num_slices``."""
    keys = as_list(keys)
    return (
        _slice_sample(
            df, keys, as_list(id_cols), df.count() if num_rows is None else num_rows
        )
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("num_slices"))
        .where(F.col("num_slices") > 1)
        .orderBy(F.desc("num_slices"), *keys)
        .limit(MAX_SLICES)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


@dataclass(frozen=True)
class Slices:
    """Boundaries that range-partition each hot key by ``order``. ``cuts`` is empty if there are no hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    large_keys: set[int]
    cuts: list[str]
    """Slice boundaries as JSON, in ascending order: the first row of every slice except each key's first slice."""
    num_rows: int = 0

    def is_large(self) -> Column:
        return _key_hash(self.keys).isin(self.large_keys)

    def number(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` index that increases with ``order`` within a hot key and is null for other keys."""
        cols = [*self.keys, *self.order]
        schema = ArrayType(df.select(*cols).schema)
        # Binary search for the number of boundaries at or before the row, unrolled one bit per step for codegen.
        sliced_df = df.withColumn("_slice", F.when(self.is_large(), 0))
        for step in (1 << bit for bit in reversed(range(len(self.cuts).bit_length()))):
            # One JSON literal is far cheaper to send and to plan than a literal for each field of each boundary.
            pivots = F.from_json(
                F.lit(f"[{','.join(self.cuts[step - 1 :: 2 * step])}]"), schema
            )
            next_bit = F.when(
                F.get(pivots, F.col("_slice")) <= F.struct(*cols), 1
            ).otherwise(0)
            sliced_df = sliced_df.withColumn("_slice", 2 * F.col("_slice") + next_bit)
        return sliced_df


def find_slices(
    df: DataFrame, groupings: Sequence[ColumnNames], order_by: Sequence[str]
) -> list[Slices]:
    """Compute the slice boundaries for each of ``groupings`` from a single count and a single sample.

    Slices have roughly equal row counts, regardless of how the ``order_by`` values are distributed.
    """
    groupings, grouping_id = [as_list(keys) for keys in groupings], F.col("_way")
    sort_keys = {
        f"way_{n}": F.when(grouping_id == n, F.struct(*keys, *order_by))
        for n, keys in enumerate(groupings)
    }
    sort_key = F.struct(*(column.alias(name) for name, column in sort_keys.items()))
    num_rows = df.count()
    sample_df = _slice_sample(
        df, list(dict.fromkeys(chain(*groupings))), order_by, num_rows
    )
    # Each group is a subset of the sample, so it has at most about SAMPLES_PER_SLICE * MAX_SLICES rows.
    boundary_rows = (
        sample_df.select(
            "*", F.posexplode(F.array(*map(_key_hash, groupings))).alias("_way", "_key")
        )
        .groupBy(grouping_id, "_key")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("sampled"))
        .select(grouping_id, "_key", F.posexplode("sampled").alias("place", "row"))
        .where((F.col("place") + 1) % SAMPLES_PER_SLICE == 0)
        .orderBy("row")
        .limit(MAX_SLICE_BOUNDARIES * len(groupings))
        .select(
            grouping_id,
            "_key",
            F.coalesce(*(F.to_json(f"row.{name}") for name in sort_keys)),
        )
        .collect()
    )
    by_grouping = (
        [(key, boundary) for i, key, boundary in boundary_rows if i == n][
            :MAX_SLICE_BOUNDARIES
        ]
        for n in range(len(groupings))
    )
    return [
        Slices(
            keys,
            order_by,
            set(dict(boundaries)),
            [boundary for _, boundary in boundaries],
            num_rows,
        )
        for keys, boundaries in zip(groupings, by_grouping)
    ]


def ensure_min_partitions(df: DataFrame, id_cols: ColumnNames) -> DataFrame:
    """Repartition ``df`` by ``id_cols`` if it has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *as_list(id_cols))
    )
