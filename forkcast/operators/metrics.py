"""Binary classification metrics, derived from the confusion matrix of ``label`` and ``prediction``."""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import safe_divide
from forkcast.operators.columns import ColumnNames, as_list
from forkcast.operators.running import HistoryWindow
from forkcast.operators.running import number_rows
from forkcast.operators.splits import LABELS
from forkcast.scratch import materialize


def _is_outcome(label: int, prediction: int) -> Column:
    return (F.col("label") == label) & (F.col("prediction") == prediction)


def _count_outcome(label: int, prediction: int) -> Column:
    return F.count_if(_is_outcome(label, prediction))


class ConfusionMetrics:
    """Metric expressions built on the confusion matrix counts ``cell(label, prediction)``. Division by zero gives 0.

    By default ``cell`` is an aggregate over scored rows, so the expressions must be used inside ``agg``.
    """

    def __init__(self, cell: Callable[[int, int], Column] = _count_outcome):
        self.cell = cell

    def support(self, label: int) -> Column:
        return self.cell(label, 0) + self.cell(label, 1)

    def total(self) -> Column:
        return self.support(0) + self.support(1)

    def precision(self, label: int) -> Column:
        return safe_divide(
            self.cell(label, label), self.cell(0, label) + self.cell(1, label)
        )

    def recall(self, label: int) -> Column:
        return safe_divide(self.cell(label, label), self.support(label))

    def f1(self, label: int) -> Column:
        twice_tp = 2 * self.cell(label, label)
        return safe_divide(twice_tp, twice_tp + self.cell(0, 1) + self.cell(1, 0))

    def accuracy(self) -> Column:
        return safe_divide(self.cell(0, 0) + self.cell(1, 1), self.total())

    def mean_recall(self) -> Column:
        return (self.recall(0) + self.recall(1)) / 2

    def balanced_accuracy(self) -> Column:
        """Return the mean recall over the labels present in the data."""
        return safe_divide(
            self.recall(0) + self.recall(1),
            F.signum(self.support(0)) + F.signum(self.support(1)),
        )


def accuracy(scored_df: DataFrame, by: ColumnNames = ()) -> DataFrame:
    """Compute ``num_rows``, ``accuracy`` and ``balanced_accuracy`` per group. Accuracies are fractions."""
    metrics = ConfusionMetrics()
    return scored_df.groupBy(*as_list(by)).agg(
        metrics.total().alias("num_rows"),
        metrics.accuracy().alias("accuracy"),
        metrics.balanced_accuracy().alias("balanced_accuracy"),
    )


def confusion_matrix(scored_df: DataFrame, by: str, groups: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` for every combination of group, label and prediction, including zero counts."""
    cells = [
        F.struct(
            F.lit(group).alias(by),
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.count_if((F.col(by) == group) & _is_outcome(label, prediction)).alias(
                "num_rows"
            ),
        )
        for group, label, prediction in product(groups, LABELS, LABELS)
    ]
    return scored_df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def _expand_group_metrics(
    scored_df: DataFrame,
    by: ColumnNames,
    build_rows: Callable[[ConfusionMetrics], list[Column]],
) -> DataFrame:
    """Aggregate each group's confusion matrix once, then explode it into the rows from ``build_rows``."""
    cells = [
        _count_outcome(*cell).alias("cell_{}_{}".format(*cell))
        for cell in product(LABELS, LABELS)
    ]
    metrics = ConfusionMetrics(
        lambda label, prediction: F.col(f"cell_{label}_{prediction}")
    )
    return (
        scored_df.groupBy(*as_list(by))
        .agg(*cells)
        .select(*as_list(by), F.inline(F.array(*build_rows(metrics))))
    )


def label_report(scored_df: DataFrame, by: ColumnNames = ()) -> DataFrame:
    """Return confusion matrix counts and metrics per group and label, along with the group's accuracy."""

    def build_rows(metrics: ConfusionMetrics) -> list[Column]:
        return [
            F.struct(
                F.lit(label).alias("label"),
                metrics.support(label).alias("support"),
                *(
                    metrics.cell(label, prediction).alias(f"predicted_{prediction}")
                    for prediction in LABELS
                ),
                metrics.precision(label).alias("precision"),
                metrics.recall(label).alias("recall"),
                metrics.f1(label).alias("f1"),
                metrics.total().alias("num_rows"),
                metrics.accuracy().alias("accuracy"),
                metrics.balanced_accuracy().alias("balanced_accuracy"),
            )
            for label in LABELS
        ]

    return _expand_group_metrics(scored_df, by, build_rows)


def classification_report(
    scored_df: DataFrame, class_names: Sequence[str], by: ColumnNames = ()
) -> DataFrame:
    """Return precision, recall and F1 per group: one row for each class, plus the macro and weighted averages."""

    def build_rows(metrics: ConfusionMetrics) -> list[Column]:
        def build_row(
            name: str, weights: Sequence[Column | float], support: Column
        ) -> Column:
            metric_fns = {
                "precision": metrics.precision,
                "recall": metrics.recall,
                "f1": metrics.f1,
            }
            return F.struct(
                F.lit(name).alias("line"),
                *(
                    (metric(0) * weights[0] + metric(1) * weights[1]).alias(key)
                    for key, metric in metric_fns.items()
                ),
                support.alias("support"),
                metrics.accuracy().alias("accuracy"),
                metrics.balanced_accuracy().alias("balanced_accuracy"),
            )

        class_weights = [
            safe_divide(metrics.support(label), metrics.total()) for label in LABELS
        ]
        return [
            build_row(class_names[0], (1, 0), metrics.support(0)),
            build_row(class_names[1], (0, 1), metrics.support(1)),
            build_row("macro avg", (0.5, 0.5), metrics.total()),
            build_row("weighted avg", class_weights, metrics.total()),
        ]

    return _expand_group_metrics(scored_df, by, build_rows)


def threshold_sweep(df: DataFrame, score_col: str) -> DataFrame:
    """Evaluate every distinct score as a decision threshold, predicting ``label`` 1 when score >= threshold."""
    per_score = df.where(F.col(score_col).isNotNull()).groupBy(
        F.col(score_col).alias("threshold")
    )
    count_exprs = [
        F.count_if(F.col("label") == label).alias(f"rows_{label}") for label in LABELS
    ]
    per_score = materialize(
        per_score.agg(*count_exprs).withColumn("falling", -F.col("threshold")),
        "score-counts",
    )
    label_counts = [F.col(f"rows_{label}") for label in LABELS]
    totals = per_score.agg(*map(F.sum, label_counts)).first()

    higher_scores = HistoryWindow(per_score, [], "falling")
    cum_counts = [higher_scores.sum(count) + count for count in label_counts]
    metrics = ConfusionMetrics(
        lambda label, prediction: (
            cum_counts[label] if prediction else totals[label] - cum_counts[label]
        )
    )
    columns = {
        "true_positives": metrics.cell(1, 1),
        "false_positives": metrics.cell(0, 1),
        "false_negatives": metrics.cell(1, 0),
        "true_negatives": metrics.cell(0, 0),
        "precision": metrics.precision(1),
        "recall": metrics.recall(1),
        "balanced_accuracy": metrics.mean_recall(),
    }
    return higher_scores.attach(columns).select("threshold", *columns)


def calibration(
    scored_df: DataFrame, groups: int = 10, id_col: str = "row_id"
) -> DataFrame:
    """Compare predicted probability with the observed positive ``rate`` in ``groups`` quantile bins, in ascending order.

    Bin sizes differ by at most one, with larger bins first. A positive ``gap`` means the model overpredicts.
    """
    bin_size, remainder = divmod(scored_df.count(), groups)
    rank = F.col("place")
    probability = F.col("probability")
    group = (
        F.greatest(
            F.floor(rank / (bin_size + 1)),
            F.floor(F.try_divide(rank - remainder, F.lit(bin_size))),
        )
        + 1
    )
    ranked_df = number_rows(scored_df, ["probability", id_col], "place")
    return ranked_df.groupBy(group.cast("int").alias("group")).agg(
        F.count("*").alias("num_rows"),
        F.sum("label").alias("positives"),
        F.min(probability).alias("min_probability"),
        F.avg(probability).alias("mean_probability"),
        F.max(probability).alias("max_probability"),
        F.avg("label").alias("rate"),
        (F.avg(probability) - F.avg("label")).alias("gap"),
    )
