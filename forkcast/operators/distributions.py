"""Data for box plots, violin plots, strip plots and histograms, computed on the full input without sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import map_values
from forkcast.operators.columns import value_counts
from forkcast.operators.joins import lookup_join
from forkcast.operators.quantiles import exact_quantiles
from forkcast.scratch import materialize

NEGLIGIBLE_DENSITY = 1e-12


def box_stats(
    df: DataFrame, col: str, by: str, groups: Sequence, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each of ``groups`` present in the data.

    Each whisker extends to the furthest value within ``iqr_factor`` times the interquartile range of the box.
    """
    value, group = F.col(col), F.col(by)
    quartiles = exact_quantiles(
        df, {key: F.when(group == key, value) for key in groups}, [0.25, 0.5, 0.75]
    )
    q1, median, q3 = (
        map_values(group, {key: quartiles[key][i] for key in groups}).cast("double")
        for i in range(3)
    )
    low_fence = q1 - iqr_factor * (q3 - q1)
    high_fence = q3 + iqr_factor * (q3 - q1)
    return (
        df.where(group.isin(*groups) & value.isNotNull())
        .groupBy(by)
        .agg(
            F.count("*").alias("num_rows"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.least(F.min(F.when(value >= low_fence, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(value <= high_fence, value)), q3).alias(
                "whisker_high"
            ),
            F.count_if(value < low_fence).alias("outliers_low"),
            F.count_if(value > high_fence).alias("outliers_high"),
        )
    )


def grouped_density(
    df: DataFrame, col: str, by: str, grid_size: int = 100, cut: float = 2.0
) -> DataFrame:
    """Estimate each group's Gaussian kernel density with Scott's bandwidth, at ``grid_size`` evenly spaced points.

    The grid extends ``cut`` bandwidths beyond the data range. Values are pre-aggregated, so the kernel is
    evaluated once per distinct value and grid point. Groups with a single distinct value are omitted.
    """
    value = F.col("_value")
    non_null_df = df.select(by, F.col(col).alias("_value")).where(value.isNotNull())
    bandwidth = F.stddev_samp(value) * F.pow(F.count("*"), -0.2)
    group_stats_df = non_null_df.groupBy(by).agg(
        F.count("*").alias("_size"),
        bandwidth.alias("bandwidth"),
        (F.min(value) - cut * bandwidth).alias("_first"),
        (F.max(value) + cut * bandwidth).alias("_last"),
        (F.min(value) < F.max(value)).alias("_varies"),
    )
    group_stats_df = materialize(group_stats_df.where("_varies"), "density-shapes")
    counts_df = non_null_df.groupBy(by, value).agg(F.count("*").alias("_repeats"))

    x = F.col("_first") + F.col("point") * (
        (F.col("_last") - F.col("_first")) / (grid_size - 1)
    )
    z = (F.col("x") - value) / F.col("bandwidth")
    kernel = F.exp(-0.5 * z * z) / (F.col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(kernel * F.col("_repeats") / F.col("_size"))
    return (
        lookup_join(counts_df, group_stats_df, by, "_value", "inner")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))))
        .withColumn("x", x)
        .groupBy(by, "point")
        .agg(
            F.min("x").alias("x"),
            F.when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density"),
            F.min("bandwidth").alias("bandwidth"),
        )
    )


def add_log_position(df: DataFrame, col: str, output_col: str) -> DataFrame:
    """Add the base-10 logarithm of ``col`` for plotting on a log axis. Non-positive values give null."""
    return df.withColumn(output_col, F.log10(col))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Count each column's values in ``bins`` equal-width bins, including empty ones. The last bin is right-inclusive.

    A constant column gets a range of width 1 centred on its value. An all-null column produces no rows.
    """
    bounds = df.agg(
        *(F.array(F.min(col), F.max(col)).cast("array<double>") for col in cols)
    ).first()
    ranges = {
        col: (low, high) if low < high else (low - 0.5, high + 0.5)
        for col, (low, high) in zip(cols, bounds)
        if low is not None
    }

    def assign_bin(col: str) -> Column:
        start, end = ranges.get(col, (0.0, 1.0))
        raw_index = F.floor(
            F.try_divide(bins * (F.col(col) - start), F.lit(end - start))
        )
        return (
            F.when(raw_index >= bins, bins - 1)
            .otherwise(raw_index)
            .cast("int")
            .alias(col)
        )

    column_name = F.col("column_name")
    bin_index = F.col("bin")
    low, high = (
        map_values(column_name, {col: ranges[col][i] for col in ranges}).cast("double")
        for i in (0, 1)
    )
    counts_df = value_counts(df.select(*map(assign_bin, cols)), cols).where(
        F.col("value").isNotNull()
    )
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("value", "num_rows")))
    per_column_df = counts_df.groupBy(column_name).agg(counts_by_bin.alias("counts"))
    return per_column_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        column_name,
        bin_index,
        (low + bin_index * (high - low) / bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / bins).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", bin_index), F.lit(0)).alias("num_rows"),
    )
