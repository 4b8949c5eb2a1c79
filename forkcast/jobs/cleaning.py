"""Jobs that profile, validate, clean and export the raw records."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.jobs._inputs import load_cleaned_records
from forkcast.operators.cleaning import band_medians, coerce_numeric
from forkcast.operators.profiling import field_profile, frequent_values
from forkcast.operators.running import number_rows
from forkcast.plans.cleaning import GRADE_BANDS, clean_records, fill_scores
from forkcast.plans.validation import find_rule_violations, compare_grades_to_scores
from forkcast.schemas import RECORD_FIELDS, RESTAURANT_ORDER, TIME_ORDER
from forkcast.sources.published import Outputs
from forkcast.sources.tables import read_inspections


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: missing values, whitespace-padded values and the mode that imputation would use."""
    return field_profile(read_inspections(spark, data_dir), RECORD_FIELDS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw field's frequent values (at least 1% of rows), such as large chains and common codes."""
    return frequent_values(read_inspections(spark, data_dir), RECORD_FIELDS)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues in the raw records that cleaning would silently impute, pass through or reject."""
    return find_rule_violations(read_inspections(spark, data_dir))


def grade_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by their assigned letter grade and the grade implied by their score."""
    return compare_grades_to_scores(read_inspections(spark, data_dir))


def score_band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the medians used to impute missing scores: one per grade band, plus the overall median."""
    medians = band_medians(
        coerce_numeric(read_inspections(spark, data_dir), "score"), "score", GRADE_BANDS
    )
    return spark.createDataFrame(list(medians.items()), "band string, median double")


def impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scores, impute missing ones with the median for their grade, and record each value's origin."""
    return fill_scores(read_inspections(spark, data_dir)).select(
        "row_id", "score", "origin"
    )


def clean_inspections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute, strip and parse the raw records. Those without a valid date are written to ``quarantined_dates``."""
    cleaned = clean_records(read_inspections(spark, data_dir))
    Outputs(spark, out_dir).publish("quarantined_dates", cleaned.rejected)
    return cleaned.records


def ordered_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned records sorted by time and by restaurant, and return their row numbers in both orders.

    ``records_by_time`` and ``records_by_restaurant`` are globally sorted when read in filename order.
    """
    records_df = load_cleaned_records(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    outputs.publish("records_by_time", records_df.orderBy(*TIME_ORDER))
    outputs.publish("records_by_restaurant", records_df.orderBy(*RESTAURANT_ORDER))
    numbered_df = number_rows(
        records_df.select("row_id", "camis", "inspection_date"),
        TIME_ORDER,
        "time_position",
        start=1,
    )
    return number_rows(numbered_df, RESTAURANT_ORDER, "restaurant_position", start=1)
