"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from forkcast.operators.columns import ColumnNames, as_list
from forkcast.operators.skew import (
    can_reuse_shuffle,
    find_hot_keys,
    estimate_sort_partitions,
)
from forkcast.scratch import materialize
from forkcast.session import get_setting

_BYTES_PER_FIELD = 16
# Each bitmap covers 2 ** _BITMAP_WIDTH_LOG2 consecutive integers.
_BITMAP_WIDTH_LOG2 = 10


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the memory that a row of ``df`` takes in a broadcast table, erring on the high side."""
    sizes = [F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            sizes.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif not isinstance(field.dataType, AtomicType):
            sizes.append(
                F.coalesce(4 * F.octet_length(F.to_json(field.name)), F.lit(0))
            )
    return reduce(operator.add, sizes)


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    return (size_bytes or 0) <= get_setting(spark, "broadcastBytes")


def is_small(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold."""
    return fits_broadcast(
        df.sparkSession, df.agg(F.sum(estimate_row_bytes(df))).first()[0]
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    id_cols: ColumnNames,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if its estimated size allows. Otherwise hot keys are salted with a hash of
    ``id_cols``, which must uniquely identify the fact rows. Finding hot keys scans ``fact_df``, or ``keys_from``
    if given as a cheaper source of the same keys. ``how`` is inner, left, left_semi or left_anti.
    """
    if is_small(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), as_list(on), how)
    keys_df = fact_df if keys_from is None else keys_from
    num_facts = keys_df.count()
    return salted_join(
        fact_df,
        lookup_df,
        on,
        id_cols,
        find_hot_keys(keys_df, on, id_cols, num_facts),
        how,
        num_facts,
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    id_cols: ColumnNames,
    hot_keys_df: DataFrame,
    how: str,
    num_facts: int = 0,
) -> DataFrame:
    """Perform a salted shuffle join, replicating only the lookup rows of hot keys, once per salt.

    ``hot_keys_df`` comes from ``find_hot_keys``. Null keys never match, but are salted like any other hot key.
    Given ``num_facts``, the join uses enough partitions for each task to sort its fact rows in memory.
    """
    on = as_list(on)
    num_salts = F.coalesce(F.col("num_slices"), F.lit(1))
    # Wrap the keys in a struct so the comparison is null-safe.
    hot_keys_df = F.broadcast(
        hot_keys_df.select(F.struct(*on).alias("_hot"), "num_slices")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, F.struct(*on) == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop(*hot_keys_df.columns)
        )

    salted_df = add_salt(fact_df, F.pmod(F.xxhash64(*as_list(id_cols)), num_salts))
    if (
        num_partitions := estimate_sort_partitions(fact_df.sparkSession, num_facts)
    ) and can_reuse_shuffle(fact_df, on):
        salted_df = salted_df.repartition(num_partitions, *on, "_salt")
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def flag_members(
    fact_df: DataFrame, members_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the integer key ``on`` is in ``members_df``. Nulls never match.

    Dense keys take about one bit each as bitmaps, so a hundred million can be broadcast without shuffling
    ``fact_df``. If the bitmaps are too large to broadcast, this falls back to a regular join on the key.
    """
    key = F.col(on).cast("bigint")
    members_df = members_df.select(on).dropna()
    block = F.shiftright(key, _BITMAP_WIDTH_LOG2)
    bit = F.pmod(key, F.lit(1 << _BITMAP_WIDTH_LOG2))
    bitmap = F.substring(
        F.bitmap_construct_agg(bit), 1, (1 << _BITMAP_WIDTH_LOG2) // 8
    ).alias("_bits")
    bitmaps_df = materialize(
        members_df.withColumn("_block", block)
        .repartition("_block")
        .groupBy("_block")
        .agg(bitmap),
        "bits",
    )
    if is_small(bitmaps_df):
        joined_df = fact_df.join(
            F.broadcast(bitmaps_df), block == F.col("_block"), "left"
        )
        byte = F.conv(
            F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        is_member = F.getbit(byte, (bit % 8).cast("int")) == 1
    else:
        joined_df = fact_df.join(
            members_df.distinct().withColumn("_found", F.lit(True)), on, "left"
        )
        is_member = F.col("_found")
    return joined_df.select(
        *fact_df.columns, F.coalesce(is_member, F.lit(False)).alias(flag_col)
    )
