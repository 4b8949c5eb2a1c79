"""Label encoding of categorical columns, backed by a dictionary table ``(column_name, value, code)``.

There are about as many distinct names as restaurants, so the dictionary stays distributed; MLlib's
``StringIndexer`` would collect it to the driver.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.columns import ColumnNames, cells
from forkcast.operators.joins import fits_broadcast, estimate_row_bytes, salted_join
from forkcast.operators.running import number_rows
from forkcast.operators.skew import find_hot_keys
from forkcast.scratch import materialize

ENTRY_KEY = ["column_name", "value"]


def assign_codes(values_df: DataFrame) -> DataFrame:
    """Assign a zero-based ``code`` to distinct ``(column_name, value)`` rows, per column and in code point order."""
    non_null_df = materialize(values_df.where(F.col("value").isNotNull()), "values")
    return number_rows(non_null_df, "value", "code", keys="column_name")


def fit_encoders(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Build the encoding dictionary from the distinct values in ``cols``."""
    return assign_codes(cells(df, cols).distinct())


def get_column_codes(dictionary_df: DataFrame, col: str, code_col: str) -> DataFrame:
    """Return the dictionary entries for one column, with ``col`` as the join key."""
    return (
        dictionary_df.where(F.col("column_name") == col)
        .select("value", "code")
        .toDF(col, code_col)
    )


def code_or_raise(col: str, code: Column) -> Column:
    """Return an expression that yields ``code`` or, if it is null, raises an error naming the unseen value."""
    return F.coalesce(
        code,
        F.raise_error(F.format_string("No code for %s value '%s'", F.lit(col), col)),
    )


def apply_encoders(
    df: DataFrame,
    dictionary_df: DataFrame,
    cols: Sequence[str],
    id_cols: ColumnNames,
    unseen: Literal["error", "null"] = "error",
) -> DataFrame:
    """Replace each value in ``cols`` with its code. ``id_cols`` must uniquely identify the rows.

    Dictionary size is estimated per column, so only columns whose codes are too large to broadcast need a shuffle.
    """
    bytes_by_col = dict(
        dictionary_df.groupBy("column_name")
        .agg(F.sum(estimate_row_bytes(dictionary_df)))
        .collect()
    )
    encoded_df = df
    for col in sorted(cols, key=lambda name: bytes_by_col.get(name, 0)):
        codes_df = get_column_codes(dictionary_df, col, "_code")
        if fits_broadcast(df.sparkSession, bytes_by_col.get(col)):
            encoded_df = encoded_df.join(F.broadcast(codes_df), col, "left")
        else:
            encoded_df = salted_join(
                encoded_df,
                codes_df,
                col,
                id_cols,
                find_hot_keys(df, col, id_cols),
                "left",
            )
        code = (
            code_or_raise(col, F.col("_code")) if unseen == "error" else F.col("_code")
        )
        encoded_df = encoded_df.withColumn(col, code).drop("_code")
    return encoded_df.select(*df.columns)


def compare_encoders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two dictionaries, returning every entry with both codes and a ``status``: added, removed, shifted or same."""
    joined_df = old_df.withColumnRenamed("code", "old_code").join(
        new_df.withColumnRenamed("code", "new_code"), ENTRY_KEY, "full"
    )
    old_code = F.col("old_code")
    new_code = F.col("new_code")
    status = (
        F.when(old_code.isNull(), "added")
        .when(new_code.isNull(), "removed")
        .when(old_code != new_code, "shifted")
        .otherwise("same")
    )
    return joined_df.withColumn("status", status)
