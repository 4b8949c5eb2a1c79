"""Jobs that compute each group of history features separately, over all cleaned records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.functions.numbers import log_frequency
from forkcast.jobs._inputs import load_cleaned_records
from forkcast.operators.scaling import max_normalize
from forkcast.plans.features import (
    CODE_FREQUENCY,
    CODE_SHARE,
    code_share_columns,
    critical_columns,
    previous_record_columns,
    restaurant_history_window,
    violation_columns,
    with_code_frequency,
)
from forkcast.plans.visits import visits_with_history
from forkcast.presets import PRESETS
from forkcast.scratch import materialize


def violation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restaurant's prior record count and violation rate for each record and preset."""
    window = restaurant_history_window(
        load_cleaned_records(spark, data_dir, ["camis", "action"])
    )
    preset_structs = [
        F.struct(
            F.lit(preset.name).alias("preset"),
            "row_id",
            *(
                column.alias(name)
                for name, column in violation_columns(window, preset).items()
            ),
        )
        for preset in PRESETS
    ]
    return window.attach({"variants": F.array(*preset_structs)}).select(
        F.inline("variants")
    )


def critical_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restaurant's prior critical and non-critical counts, shares and ratio for each record."""
    window = restaurant_history_window(
        load_cleaned_records(spark, data_dir, ["camis", "critical_flag"])
    )
    columns = critical_columns(window)
    return window.attach(columns).select("row_id", *columns)


def previous_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag features: the violation code and outcome of the restaurant's previous record."""
    window = restaurant_history_window(
        load_cleaned_records(
            spark, data_dir, ["camis", "violation_code", "critical_flag"]
        )
    )
    columns = previous_record_columns(window)
    return window.attach(columns).select("row_id", *columns)


def code_frequency_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and decayed count of prior occurrences of each record's violation code across restaurants."""
    records_df = load_cleaned_records(spark, data_dir, ["violation_code"])
    return with_code_frequency(records_df).select(
        "row_id", "violation_code", "prior_uses", CODE_FREQUENCY
    )


def restaurant_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each record, compute the share of the restaurant's prior records with the same violation code."""
    window = restaurant_history_window(
        load_cleaned_records(spark, data_dir, ["camis", "violation_code"])
    )
    columns = code_share_columns(window)
    return window.attach(columns).select("row_id", *columns)


def rescale_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform both code frequency features, and max-normalize the decayed frequency."""
    window = restaurant_history_window(
        with_code_frequency(
            load_cleaned_records(spark, data_dir, ["camis", "violation_code"])
        )
    )
    frequencies_df = materialize(
        window.attach(code_share_columns(window)).select(
            "row_id", CODE_FREQUENCY, CODE_SHARE
        ),
        "codes",
    )
    return max_normalize(frequencies_df, CODE_FREQUENCY, "relative_freq").select(
        "row_id",
        log_frequency(F.col(CODE_FREQUENCY)).alias("log_freq"),
        log_frequency(F.col(CODE_SHARE)).alias("log_share"),
        "relative_freq",
    )


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records into visits and add history features from the restaurant's strictly earlier visits."""
    return visits_with_history(
        load_cleaned_records(spark, data_dir, ["camis", "critical_flag", "score"])
    )
