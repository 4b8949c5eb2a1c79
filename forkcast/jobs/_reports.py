"""Metrics reported by every training job."""

from pyspark.sql import DataFrame

from forkcast.operators.metrics import label_report
from forkcast.operators.splits import split_proportions
from forkcast.sources.published import Outputs


def report_split(outputs: Outputs, design_df: DataFrame) -> None:
    """Report the train/test proportions and class counts before oversampling."""
    outputs.report_rows("split", split_proportions(design_df))


def report_scores(outputs: Outputs, scored_df: DataFrame) -> None:
    """Report each split's accuracy and balanced accuracy, plus per-label confusion counts, precision, recall and F1."""
    outputs.report_rows("scores", label_report(scored_df, "split"))
