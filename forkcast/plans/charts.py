"""Source tables for the analysts' charts, all derived from the exploratory feature table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import map_values
from forkcast.operators.distributions import (
    box_stats,
    grouped_density,
    add_log_position,
)
from forkcast.operators.scaling import minmax_normalize
from forkcast.plans.features import CODE_FREQUENCY, is_critical
from forkcast.schemas import CRITICAL, NOT_CRITICAL

OUTCOME_CODES = {NOT_CRITICAL: 0, CRITICAL: 1}
DIMENSIONS = ("boro", "inspection_year", "inspection_month", "prev_critical")
CRITICAL_RATIO = "critical_to_non_critical_ratio"


def outcome_counts(features: DataFrame, by: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Count rows by outcome and the given dimensions. With all dimensions, one scan feeds every bar chart."""
    return features.groupBy(*by, "critical_flag").agg(F.count("*").alias("num_rows"))


def _roll_up(counts: DataFrame, *by: str) -> DataFrame:
    num_rows = F.sum("num_rows")
    num_critical = F.sum(is_critical() * F.col("num_rows"))
    return counts.groupBy(*by).agg(
        num_rows.alias("num_rows"),
        num_critical.alias("critical_rows"),
        (num_critical / num_rows).alias("critical_rate"),
    )


def critical_by_borough(counts: DataFrame) -> DataFrame:
    return _roll_up(counts, "boro")


def critical_rate_by_year(counts: DataFrame) -> DataFrame:
    return _roll_up(counts, "inspection_year")


def critical_rate_by_month(counts: DataFrame) -> DataFrame:
    """Compute the critical rate by calendar month across all years."""
    return _roll_up(counts, "inspection_month")


def outcomes_by_month(counts: DataFrame) -> DataFrame:
    return _roll_up(counts, "inspection_month", "critical_flag").drop(
        "critical_rows", "critical_rate"
    )


def outcome_transitions(counts: DataFrame) -> DataFrame:
    """Count transitions from a restaurant's previous outcome to its current one."""
    return _roll_up(counts, "prev_critical", "critical_flag").drop(
        "critical_rows", "critical_rate"
    )


def bar_charts(counts: DataFrame) -> DataFrame:
    """Union the five bar charts in long format: ``chart``, ``category``, ``outcome``, ``num_rows``, ``value``."""
    all_outcomes = F.lit("all")
    critical_flag = F.col("critical_flag")

    def to_long_format(
        chart_name: str, df: DataFrame, outcome: Column, value_col: str
    ) -> DataFrame:
        category = F.col(df.columns[0]).cast("string")
        columns = [
            F.lit(chart_name),
            category,
            outcome,
            F.col("num_rows"),
            F.col(value_col).cast("double"),
        ]
        return df.select(*columns).toDF(
            "chart", "category", "outcome", "num_rows", "value"
        )

    charts = [
        to_long_format(
            "critical_by_boro",
            critical_by_borough(counts),
            all_outcomes,
            "critical_rows",
        ),
        to_long_format(
            "critical_rate_by_year",
            critical_rate_by_year(counts),
            all_outcomes,
            "critical_rate",
        ),
        to_long_format(
            "critical_rate_by_month",
            critical_rate_by_month(counts),
            all_outcomes,
            "critical_rate",
        ),
        to_long_format(
            "outcomes_by_month", outcomes_by_month(counts), critical_flag, "num_rows"
        ),
        to_long_format(
            "outcome_transitions",
            outcome_transitions(counts),
            critical_flag,
            "num_rows",
        ),
    ]
    return reduce(DataFrame.union, charts)


def join_boundaries(boundaries: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each borough boundary to its critical row count and the min-max normalized count, ``shade``.

    Normalization happens before the join, so boroughs without a boundary still affect the scale.
    """
    normalized = minmax_normalize(critical_by_borough(counts), "critical_rows", "shade")
    joined = boundaries.join(normalized, F.col("boro_name") == F.col("boro"), "left")
    return joined.select("boro_name", "critical_rows", "shade", "geometry")


def _with_outcome(features: DataFrame) -> DataFrame:
    """Encode ``critical_flag`` as ``outcome``, dropping rows whose flag is not in ``OUTCOME_CODES``."""
    encoded = features.withColumn(
        "outcome", map_values(F.col("critical_flag"), OUTCOME_CODES)
    )
    return encoded.where(F.col("outcome").isNotNull())


def ratio_box_stats(features: DataFrame) -> DataFrame:
    return box_stats(
        _with_outcome(features), CRITICAL_RATIO, "outcome", list(OUTCOME_CODES.values())
    )


def frequency_densities(features: DataFrame) -> DataFrame:
    return grouped_density(_with_outcome(features), CODE_FREQUENCY, "outcome")


def frequency_strip_points(features: DataFrame) -> DataFrame:
    return add_log_position(
        _with_outcome(features).select("row_id", "outcome", CODE_FREQUENCY),
        CODE_FREQUENCY,
        "log_freq",
    )
