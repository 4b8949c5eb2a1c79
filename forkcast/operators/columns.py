"""Column selection and reshaping helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

ColumnNames = str | Sequence[str]
_SEPARATOR = "\x1f"


def as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _columns_of_type(
    df: DataFrame, dtype: type[DataType], subset: Sequence[str] | None
) -> list[str]:
    schema = df.schema
    return [
        name
        for name in (df.columns if subset is None else subset)
        if isinstance(schema[name].dataType, dtype)
    ]


def text_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    return _columns_of_type(df, StringType, subset)


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    return _columns_of_type(df, NumericType, subset)


def pack_text_columns(
    df: DataFrame, cols: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Concatenate pass-through string columns. Return the packed DataFrame and an expression to unpack each column.

    This reduces shuffle size: each string field's offset, length and padding take as much space as a short string.
    Rows where any of the strings is null or contains the separator fall back to a struct, so packing is lossless.
    """
    if len(cols) < 2:
        return df, {}
    separator = F.lit(_SEPARATOR)
    packed_text = F.col("_texts")
    fallback_struct = F.col("_texts_apart")
    can_pack = F.coalesce(~F.concat(*cols).contains(separator), F.lit(False))
    packed_df = df.withColumns(
        {
            "_texts": F.when(can_pack, F.concat_ws(_SEPARATOR, *cols)),
            "_texts_apart": F.when(~can_pack, F.struct(*cols)),
        }
    )
    parts = {
        col: F.split_part(packed_text, separator, F.lit(position))
        for position, col in enumerate(cols, start=1)
    }
    return packed_df.drop(*cols), {
        col: F.coalesce(part, fallback_struct[col]) for col, part in parts.items()
    }


def cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows, nulls included, so one aggregation covers them all."""
    return df.unpivot([], list(cols), "column_name", "value")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` per ``(column_name, value)``. Frequent values are pre-aggregated before the shuffle."""
    return (
        cells(df, cols)
        .groupBy("column_name", "value")
        .count()
        .withColumnRenamed("count", "num_rows")
    )
