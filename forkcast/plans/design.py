"""Build the numeric design matrix from the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.encoding import apply_encoders, get_column_codes, code_or_raise
from forkcast.operators.joins import flag_members, lookup_join
from forkcast.operators.oversampling import smote
from forkcast.operators.profiles import last_n, get_latest_records
from forkcast.operators.splits import (
    get_test_rows,
    assign_split,
    holdout_latest,
    split_name,
    train_rows,
)
from forkcast.plans.features import is_critical
from forkcast.presets import TARGET, Preset
from forkcast.schemas import RESTAURANT_ORDER
from forkcast.scratch import materialize

# The feature columns that ``label_and_split`` reads.
SPLIT_COLUMNS = (*RESTAURANT_ORDER, "dba", TARGET)


def label_and_split(features: DataFrame, preset: Preset) -> DataFrame:
    """Add ``label`` and ``split``. The latest record per ``dba`` is held out, so a whole chain has one test row."""
    return holdout_latest(features, "dba", preset.holdout_order).withColumn(
        "label", is_critical()
    )


def model_inputs(preset: Preset) -> list[Column]:
    """Return the encoded features as doubles. Category codes are treated as numeric, and no scaling is applied."""
    return [F.col(feature).cast("double") for feature in preset.features]


def build_design(features: DataFrame, encoders: DataFrame, preset: Preset) -> DataFrame:
    """Return ``row_id``, ``split``, ``label`` and the sixteen model inputs for every feature row.

    ``dba`` is the only categorical feature whose cardinality grows with the data. A single join looks up both
    its code and its holdout row ID, so the rows are shuffled at most once.
    """
    dba_lookup = (
        get_latest_records(features, "dba", preset.holdout_order)
        .join(get_column_codes(encoders, "dba", "code"), "dba", "left")
        .select(
            "dba",
            code_or_raise("dba", F.col("code")).alias("name_code"),
            F.col("row_id").alias("held_out"),
        )
    )
    other_text_features = [
        feature for feature in preset.text_features if feature != "dba"
    ]
    encoded = apply_encoders(
        features.withColumn("label", is_critical()),
        encoders,
        other_text_features,
        "row_id",
    )
    joined = lookup_join(
        encoded, materialize(dba_lookup, "names"), "dba", "row_id", keys_from=features
    )
    return joined.withColumn("dba", F.col("name_code")).select(
        "row_id",
        split_name(F.col("row_id") == F.col("held_out")).alias("split"),
        "label",
        *model_inputs(preset),
    )


def build_test_design(
    features: DataFrame, encoders: DataFrame, preset: Preset
) -> DataFrame:
    """Return the test rows of ``build_design``, filtering first to avoid encoding or shuffling the training rows."""
    latest = get_latest_records(features, "dba", preset.holdout_order)
    # A row with a null row_id is never held out, but it can still be the latest for its dba.
    candidates = flag_members(features, latest, "row_id", "_latest").where(
        F.col("_latest") | F.col("row_id").isNull()
    )
    return get_test_rows(
        build_design(
            materialize(candidates.drop("_latest"), "latest-rows"), encoders, preset
        )
    )


def build_validation_design(
    design: DataFrame, features: DataFrame, preset: Preset
) -> DataFrame:
    """Split the training rows again, holding out the latest one per ``dba`` for validation."""
    second_latest = last_n(features, "dba", preset.holdout_order, 2).where(
        F.col("recency") == 2
    )
    return assign_split(train_rows(design), second_latest)


def oversample_train_rows(design: DataFrame, preset: Preset) -> DataFrame:
    """Oversample the training rows with SMOTE until the classes are balanced. Held-out rows are not used."""
    return smote(train_rows(design), preset.features, preset.whole_features)
