"""Feature scaling. Each operator computes its statistics in one aggregation and returns a projection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import safe_divide


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def minmax_normalize(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add column ``name`` with ``col`` min-max scaled to [0, 1], or 0 if ``col`` is constant."""
    col_min, col_max = map(_double_literal, df.agg(F.min(col), F.max(col)).first())
    return df.withColumn(
        name,
        F.when(
            F.col(col).isNotNull(), safe_divide(F.col(col) - col_min, col_max - col_min)
        ),
    )


def max_normalize(df: DataFrame, col: str, name: str) -> DataFrame:
    """Add column ``name`` with ``col`` divided by its maximum, or 0 if the maximum is 0."""
    col_max = _double_literal(df.agg(F.max(col)).first()[0])
    return df.withColumn(
        name, F.when(F.col(col).isNotNull(), safe_divide(F.col(col), col_max))
    )


def standardize(df: DataFrame, cols: Sequence[str], fitted_on: DataFrame) -> DataFrame:
    """Convert ``cols`` to z-scores using the mean and population standard deviation of ``fitted_on``.

    Constant columns are only centred. MLlib's ``StandardScaler`` would use the sample standard deviation.
    """

    def mean_and_std(col: str) -> Column:
        has_variance = F.min(col) < F.max(col)
        return F.when(has_variance, F.array(F.avg(col), F.stddev_pop(col))).otherwise(
            F.array(F.min(col), F.lit(1.0))
        )

    stats = zip(cols, fitted_on.agg(*map(mean_and_std, cols)).first())
    return df.withColumns(
        {
            col: (F.col(col) - _double_literal(mean)) / (std or 1.0)
            for col, (mean, std) in stats
        }
    )
