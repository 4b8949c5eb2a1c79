"""Reduce an entity's rows to its latest record or a recency-weighted profile.

Partial aggregation and latest-row selection run in each input partition before the shuffle, so a key with
billions of rows shuffles only a few per partition. ``order_by`` must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.numbers import blend_with_mean
from forkcast.operators.columns import (
    ColumnNames,
    as_list,
    pack_text_columns,
    text_columns,
)
from forkcast.operators.running import HistoryWindow

RECENT_ROWS = 10
LATEST_WEIGHT = 0.6
ROLLING_BLOCK_ROWS = 2_000


def last_n(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, n: int = RECENT_ROWS
) -> DataFrame:
    """Return the last ``n`` rows per key, with a ``recency`` rank that is 1 for the latest."""
    newest_first = Window.partitionBy(*as_list(keys)).orderBy(
        *(F.desc(col) for col in as_list(order_by))
    )
    return df.withColumn("recency", F.row_number().over(newest_first)).where(
        F.col("recency") <= n
    )


def get_latest_records(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames
) -> DataFrame:
    """Return the latest row per key. Unlike ``dropDuplicates``, the row that is kept is deterministic."""
    return last_n(df, keys, order_by, 1).drop("recency")


def record_counts(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Count the rows per key as ``num_records``."""
    return df.groupBy(*as_list(keys)).agg(F.count("*").alias("num_records"))


def recent_mode(col: str) -> Column:
    """Return the most frequent value in a small group of rows, breaking ties by the smallest value."""
    return F.mode(col, deterministic=True)


def recency_profiles(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    weight: float = LATEST_WEIGHT,
    n: int = RECENT_ROWS,
) -> DataFrame:
    """Build one profile row per key, including its ``num_records``.

    Numeric columns are a weighted average of the latest value and the mean of all the key's rows. Text columns
    are the mode of the last ``n`` rows.
    """
    keys = as_list(keys)
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias("num_records"),
        *(F.avg(col).alias(f"_mean_{col}") for col in numeric_cols),
    )
    packed_df, unpack_exprs = pack_text_columns(
        df,
        [
            col
            for col in text_columns(df, text_cols)
            if col not in keys + as_list(order_by)
        ],
    )
    recent_df = (
        last_n(packed_df, keys, order_by, n)
        .withColumns(unpack_exprs)
        .groupBy(*keys)
        .agg(
            *(F.min_by(col, "recency").alias(col) for col in numeric_cols),
            *(recent_mode(col).alias(col) for col in text_cols),
        )
    )
    blended_cols = [
        blend_with_mean(F.col(col), F.col(f"_mean_{col}"), weight).alias(col)
        for col in numeric_cols
    ]
    return stats_df.join(recent_df, keys).select(
        *keys, "num_records", *blended_cols, *text_cols
    )


def rolling_profiles(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    weight: float = LATEST_WEIGHT,
    n: int = RECENT_ROWS,
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Replace the listed columns of each row with the profile of the preceding rows for its key.

    The first row of each key has no profile and is dropped. Numeric columns must not contain nulls. Rolling
    modes are computed over blocks of a key's rows, each prefixed with the last ``n`` rows of the previous block.
    """
    block_rows = max(block_rows, n)
    history = HistoryWindow(df, keys, order_by)
    blended_cols = {
        col: blend_with_mean(
            history.previous(F.col(col)),
            F.try_divide(history.sum(F.col(col).cast("double")), history.count()),
            weight,
        )
        for col in numeric_cols
    }
    blended_df = history.attach({"num_records": history.count(), **blended_cols})

    row_index = F.col("num_records")
    own_block = F.floor(row_index / block_rows)
    blocks_df = blended_df.withColumn(
        "_block",
        F.explode(F.sequence(own_block, F.floor((row_index + n) / block_rows))),
    )
    trailing_window = (
        Window.partitionBy(*as_list(keys), "_block")
        .orderBy(row_index)
        .rowsBetween(-n, -1)
    )
    profiles_df = blocks_df.withColumns(
        {col: recent_mode(col).over(trailing_window) for col in text_cols}
    )
    return profiles_df.where((F.col("_block") == own_block) & (row_index > 0)).drop(
        "_block"
    )
