"""Jobs that encode, split, scale and oversample the feature tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    load_cleaned_records,
    build_design_matrix,
    load_features,
    materialize_design_matrix,
)
from forkcast.operators import encoding
from forkcast.operators.neighbours import nearest_neighbours
from forkcast.operators.oversampling import minority_rows, smote_to_targets
from forkcast.operators.scaling import standardize
from forkcast.operators.splits import (
    add_class_weights,
    count_by_class,
    holdout_random,
    split_proportions,
    train_rows,
)
from forkcast.plans.design import SPLIT_COLUMNS, oversample_train_rows, label_and_split
from forkcast.plans.features import build_features, is_critical
from forkcast.presets import DEPLOYED, EXPLORATORY, PRESETS, Preset
from forkcast.scratch import materialize
from forkcast.session import map_concurrently
from forkcast.sources.published import Outputs

# Maximum distance error of an approximate neighbour compared with the exact neighbour of the same rank.
NEIGHBOUR_SLACK = 1.0
MIN_CLASS_TARGET = 100_000
_SPLIT_FIELDS = EXPLORATORY.only(*SPLIT_COLUMNS).source_fields


def fit_encoders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a label encoder for each production text feature and publish them as ``encoders``."""
    features_df = load_features(spark, data_dir, DEPLOYED.only(*DEPLOYED.text_features))
    return Outputs(spark, out_dir).publish(
        "encoders", encoding.fit_encoders(features_df, DEPLOYED.text_features)
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production design matrix, holding out the latest record for each restaurant name."""
    return build_design_matrix(load_features(spark, data_dir, DEPLOYED), DEPLOYED)


def design_matrix_exploratory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory design matrix. A chain's holdout record comes from its last branch."""
    return build_design_matrix(load_features(spark, data_dir, EXPLORATORY), EXPLORATORY)


def _build_splits_by_preset(records_df: DataFrame) -> dict[str, DataFrame]:
    """Build both presets' train/test splits from the same cleaned records.

    The presets use different fill values for a missing action, but neither value indicates a violation.
    """

    def build_split(preset: Preset) -> DataFrame:
        features_df = build_features(records_df, preset.only(*SPLIT_COLUMNS)).rows
        return label_and_split(features_df, preset).select("row_id", "split", "label")

    return {
        preset.name: df
        for preset, df in zip(
            PRESETS, map_concurrently(records_df.sparkSession, build_split, PRESETS)
        )
    }


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the train/test proportions, class counts and balanced class weights for both presets."""
    splits = _build_splits_by_preset(
        load_cleaned_records(spark, data_dir, _SPLIT_FIELDS)
    )
    combined_df = reduce(
        DataFrame.union,
        (df.withColumn("preset", F.lit(name)) for name, df in splits.items()),
    )
    return split_proportions(combined_df, "preset")


def preset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by their role under each preset: train, test or trimmed."""
    records_df = load_cleaned_records(spark, data_dir, _SPLIT_FIELDS)
    splits_by_role_col = {
        f"{name}_role": df for name, df in _build_splits_by_preset(records_df).items()
    }
    for role_col, split_df in splits_by_role_col.items():
        records_df = records_df.join(
            split_df.select("row_id", F.col("split").alias(role_col)), "row_id", "left"
        )
    return (
        records_df.na.fill("trimmed", list(splits_by_role_col))
        .groupBy(*splits_by_role_col)
        .agg(
            F.count("*").alias("num_rows"),
            F.sum(is_critical()).alias("critical_rows"),
            F.count_distinct("camis").alias("num_restaurants"),
        )
    )


def train_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add balanced class weights to the production training rows, as an alternative to oversampling."""
    train_df = train_rows(
        label_and_split(
            load_features(spark, data_dir, DEPLOYED.only(*SPLIT_COLUMNS)), DEPLOYED
        )
    )
    return add_class_weights(
        materialize(train_df.select("row_id", "label"), "train-labels")
    )


def random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split of the exploratory feature rows."""
    features_df = load_features(
        spark, data_dir, EXPLORATORY.only("row_id", "critical_flag")
    )
    return holdout_random(features_df.select("row_id", is_critical().alias("label")))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the exploratory design matrix using the training set's mean and standard deviation."""
    design_df = materialize_design_matrix(spark, data_dir, EXPLORATORY)
    return standardize(design_df, EXPLORATORY.features, fitted_on=train_rows(design_df))


def minority_neighbours(
    spark: SparkSession, data_dir: str, slack: float = 0.0
) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class training row."""
    minority_df = minority_rows(
        train_rows(materialize_design_matrix(spark, data_dir, DEPLOYED))
    )
    return nearest_neighbours(minority_df, DEPLOYED.features, slack=slack)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``minority_neighbours`` by pruning cells that could only yield slightly closer neighbours."""
    return minority_neighbours(spark, data_dir, NEIGHBOUR_SLACK)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the production training set by oversampling the minority class with SMOTE."""
    return oversample_train_rows(
        materialize_design_matrix(spark, data_dir, DEPLOYED), DEPLOYED
    )


def smote_to_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample both classes of the exploratory training set to a 2:1 ratio of critical to non-critical rows."""
    train_df = train_rows(materialize_design_matrix(spark, data_dir, EXPLORATORY))
    target_count = max(MIN_CLASS_TARGET, *count_by_class(train_df).values())
    return smote_to_targets(
        train_df,
        EXPLORATORY.features,
        {0: target_count, 1: 2 * target_count},
        EXPLORATORY.whole_features,
    )
