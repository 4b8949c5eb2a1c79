"""Jobs that build the feature tables and analyse their outlier trimming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    build_audited_features,
    load_cleaned_records,
    load_features,
    publish_features,
    report_bounds,
)
from forkcast.operators.distributions import histogram
from forkcast.operators.profiles import get_latest_records
from forkcast.operators.quantiles import quantile_sketches
from forkcast.operators.trimming import (
    TRIM_PERCENTILES,
    quantile_bounds,
    summarize_trimming,
    trim_outliers,
    within_bounds,
)
from forkcast.plans import features
from forkcast.plans.features import CODE_FREQUENCY, CODE_SHARE, OUTLIER_COLUMNS
from forkcast.presets import DEPLOYED, EXPLORATORY
from forkcast.schemas import RESTAURANT_ORDER, TIME_ORDER
from forkcast.scratch import materialize
from forkcast.sources.published import Outputs
from forkcast.sources.tables import read_inspections

# Maximum rank error of an approximate percentile, as a fraction of the row count.
QUANTILE_RELATIVE_ERROR = 0.0005
HISTOGRAM_COLUMNS = ("score", "violation_percentage", "num_inspections", "num_critical")
_HISTOGRAM_SOURCE_FIELDS = EXPLORATORY.only(*HISTOGRAM_COLUMNS).source_fields


def build_features_deployed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and publish the production feature table: clean, derive restaurant history, trim outliers."""
    return publish_features(read_inspections(spark, data_dir), Outputs(spark, out_dir))


def build_features_exploratory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the exploratory feature table, which includes the postal code and trims outliers in two passes."""
    return build_audited_features(
        read_inspections(spark, data_dir), EXPLORATORY, Outputs(spark, out_dir)
    )


def approx_build_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the production features trimmed with approximate bounds, and return all rows with a ``kept`` flag."""
    outputs = Outputs(spark, out_dir)
    history_df = features.derive_history(
        load_cleaned_records(spark, data_dir, DEPLOYED.source_fields), DEPLOYED
    ).rows
    bounds = quantile_bounds(
        history_df, OUTLIER_COLUMNS, rank_error=QUANTILE_RELATIVE_ERROR
    )
    report_bounds(outputs, bounds)
    outputs.publish(
        "features",
        features.select_features(history_df.where(within_bounds(bounds)), DEPLOYED),
    )
    return history_df.withColumn(
        "kept", F.coalesce(within_bounds(bounds), F.lit(False))
    )


def latest_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest exploratory feature row for each restaurant, treating a chain's branches separately."""
    return get_latest_records(
        load_features(spark, data_dir, EXPLORATORY), "camis", TIME_ORDER
    )


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact percentile bounds used to trim the production features, and how many rows each removes."""
    preset = DEPLOYED.only(*OUTLIER_COLUMNS)
    history_df = features.derive_history(
        load_cleaned_records(spark, data_dir, preset.source_fields), preset
    ).rows
    return summarize_trimming(history_df, quantile_bounds(history_df, OUTLIER_COLUMNS))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for all five trimmed columns in the same pass that derives the columns."""
    records_df = features.with_code_frequency(
        load_cleaned_records(spark, data_dir, _HISTOGRAM_SOURCE_FIELDS)
    )
    history_df = features.with_restaurant_history(records_df, DEPLOYED)
    sketches_df = quantile_sketches(
        history_df,
        [*OUTLIER_COLUMNS, CODE_FREQUENCY],
        TRIM_PERCENTILES,
        QUANTILE_RELATIVE_ERROR,
    )
    percentile_structs = [
        F.struct(
            F.lit(int(100 * p)).alias("percent"),
            "num_rows",
            F.get("quantiles", i).alias("value"),
        )
        for i, p in enumerate(TRIM_PERCENTILES)
    ]
    return sketches_df.select("column_name", F.inline(F.array(*percentile_structs)))


def trim_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop outliers in decayed code frequency, as in the exploratory build's intermediate trimming step."""
    records_df = features.with_code_frequency(
        load_cleaned_records(spark, data_dir, ["violation_code"])
    )
    trimmed_df, bounds = features.trim_code_frequency_outliers(
        records_df.select("row_id", CODE_FREQUENCY)
    )
    return trimmed_df.select("*", *bounds[CODE_FREQUENCY].columns())


def trim_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop code frequency outliers, then outliers in the code's share of the restaurant's prior records."""
    records_df = features.with_code_frequency(
        load_cleaned_records(spark, data_dir, ["camis", "violation_code"])
    )
    inliers_df = features.trim_code_frequency_outliers(
        records_df.select(*RESTAURANT_ORDER, "violation_code", CODE_FREQUENCY)
    ).rows
    window = features.restaurant_history_window(inliers_df)
    shares_df = window.attach(features.code_share_columns(window)).select(
        "row_id", CODE_SHARE
    )
    trimmed_df, bounds = trim_outliers(
        materialize(shares_df, "code-shares"), [CODE_SHARE]
    )
    return trimmed_df.select("*", *bounds[CODE_SHARE].columns())


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bin histograms of four exploratory features before the final outlier trim."""
    records_df = features.with_code_frequency(
        load_cleaned_records(spark, data_dir, _HISTOGRAM_SOURCE_FIELDS)
    )
    history_df = features.with_restaurant_history(records_df, EXPLORATORY).select(
        *HISTOGRAM_COLUMNS, CODE_FREQUENCY
    )
    return histogram(
        features.trim_code_frequency_outliers(history_df).rows, HISTOGRAM_COLUMNS
    )
