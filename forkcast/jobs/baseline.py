"""Rule-based baseline for the trained models: predict a critical violation from the inspection score alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import load_cleaned_records, load_features
from forkcast.operators.metrics import (
    classification_report,
    confusion_matrix,
    threshold_sweep,
)
from forkcast.operators.splits import TEST, TRAIN
from forkcast.plans.cleaning import GRADE_BANDS
from forkcast.plans.design import SPLIT_COLUMNS, label_and_split
from forkcast.plans.features import is_critical
from forkcast.presets import DEPLOYED
from forkcast.schemas import CRITICAL, NOT_CRITICAL


def _score_with_baseline_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a critical violation for each production row whose score is worse than grade A."""
    is_worse_than_a = F.col("score") >= GRADE_BANDS["A"][1]
    labelled_df = label_and_split(
        load_features(spark, data_dir, DEPLOYED.only(*SPLIT_COLUMNS, "score")), DEPLOYED
    )
    return labelled_df.withColumn("prediction", is_worse_than_a.cast("int"))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the "worse than grade A" baseline on the train and test splits."""
    return confusion_matrix(
        _score_with_baseline_rule(spark, data_dir), "split", (TRAIN, TEST)
    )


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the baseline's precision, recall, F1, accuracy and balanced accuracy on both splits."""
    return classification_report(
        _score_with_baseline_rule(spark, data_dir), (NOT_CRITICAL, CRITICAL), "split"
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct score as a threshold for predicting a critical violation."""
    records_df = load_cleaned_records(spark, data_dir, ["critical_flag", "score"])
    return threshold_sweep(records_df.withColumn("label", is_critical()), "score")
