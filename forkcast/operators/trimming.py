"""Range filters and percentile-based outlier trimming."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.quantiles import approx_quantiles, exact_quantiles

Closed = Literal["both", "left", "right", "neither"]
TRIM_PERCENTILES = (0.01, 0.99)


class Bounds(NamedTuple):
    """Lower and upper trimming bounds. Both are None if the column has no non-null values."""

    low: float | None
    high: float | None

    def columns(self) -> list[Column]:
        return [
            F.lit(value).cast("double").alias(name)
            for name, value in self._asdict().items()
        ]


def in_range(
    value: Column, low: float | None, high: float | None, closed: Closed = "both"
) -> Column:
    """Return whether the value is in the range. ``closed`` specifies which endpoints are inclusive."""
    above_low = value >= low if closed in ("both", "left") else value > low
    below_high = value <= high if closed in ("both", "right") else value < high
    return above_low & below_high


def filter_range(
    df: DataFrame, col: str, low: float, high: float, closed: Closed = "both"
) -> DataFrame:
    """Keep the rows where ``col`` is in the range. Rows with a null value are dropped."""
    return df.where(in_range(F.col(col), low, high, closed))


def quantile_bounds(
    df: DataFrame,
    cols: Sequence[str],
    probs: tuple[float, float] = TRIM_PERCENTILES,
    rank_error: float = 0.0,
) -> dict[str, Bounds]:
    """Compute each column's lower and upper percentile. Results are exact unless ``rank_error`` is nonzero."""
    quantiles = (
        approx_quantiles(df, cols, probs, rank_error)
        if rank_error
        else exact_quantiles(df, cols, probs)
    )
    return {col: Bounds(*quantiles[col]) for col in cols}


def within_bounds(bounds: Mapping[str, Bounds]) -> Column:
    """Return whether every column in ``bounds`` is within its inclusive range."""
    return reduce(
        operator.and_,
        (in_range(F.col(col), *limits) for col, limits in bounds.items()),
        F.lit(True),
    )


def trim_outliers(
    df: DataFrame, cols: Sequence[str], probs: tuple[float, float] = TRIM_PERCENTILES
) -> tuple[DataFrame, dict[str, Bounds]]:
    """Drop rows outside any column's percentile range and return the remaining rows with the bounds.

    All bounds are computed on the untrimmed input, so the order of ``cols`` does not matter.
    """
    bounds = quantile_bounds(df, cols, probs)
    for col, limits in bounds.items():
        df = filter_range(df, col, *limits)
    return df, bounds


def summarize_trimming(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Return one row per column in ``bounds``, with its bounds and the number of values below and above them."""
    column_stats = [
        F.struct(
            F.lit(col).alias("column_name"),
            *limits.columns(),
            F.count_if(F.col(col) < limits.low).alias("rows_below"),
            F.count_if(F.col(col) > limits.high).alias("rows_above"),
        )
        for col, limits in bounds.items()
    ]
    return df.agg(F.array(*column_stats).alias("effects")).select(F.inline("effects"))
