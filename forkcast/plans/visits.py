"""Visit-level history features without target leakage.

The record-level features include the record's own score and violation code, so their holdout accuracy does
not measure forecast accuracy. These features use only data available before the inspection.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.models.examples import Examples, Learner
from forkcast.models.scoring import predict
from forkcast.operators.profiles import get_latest_records
from forkcast.operators.running import HistoryWindow
from forkcast.plans.features import is_critical
from forkcast.scratch import materialize

UNINSPECTED_DATE = "1900-01-01"
VISIT_KEY = ["camis", "inspection_date"]
FORECAST_INPUTS = (
    "visit_month",
    "prior_visits",
    "prior_critical_visits",
    "prior_mean_score",
    "prev_label",
    "prev_score",
    "days_since_prev",
)


def visits_with_history(records: DataFrame) -> DataFrame:
    """Aggregate to one row per restaurant and date, with its label and features from the restaurant's prior visits."""
    visit_date = F.to_date("inspection_date")
    label = F.col("label")
    score = F.col("score")
    visits = (
        records.where(visit_date != F.lit(UNINSPECTED_DATE).cast("date"))
        .groupBy(*VISIT_KEY)
        .agg(
            F.count("*").alias("num_records"),
            F.max(is_critical()).alias("label"),
            F.max(score).alias("score"),
        )
    )
    history = HistoryWindow(materialize(visits, "visits"), "camis", "inspection_date")
    return history.attach(
        {
            "prior_visits": history.count(),
            "prior_critical_visits": history.sum(label),
            "prior_mean_score": F.try_divide(
                history.sum(score), history.sum(score.isNotNull().cast("int"))
            ),
            "prev_label": history.previous(label),
            "prev_score": history.previous(score),
            "days_since_prev": F.datediff(visit_date, history.previous(visit_date)),
        }
    )


def forecast_latest_visits(visits: DataFrame, learner: Learner) -> DataFrame:
    """Hold out each restaurant's latest return visit, train on the other return visits, and score the holdout."""
    return_visits = visits.where(F.col("prior_visits") > 0).withColumn(
        "visit_month", F.month("inspection_date")
    )
    # Scores are null only if the feed has no scores at all, in which case they carry no signal.
    return_visits = materialize(
        return_visits.na.fill(0.0, ["prior_mean_score", "prev_score"]), "return-visits"
    )
    holdout = materialize(
        get_latest_records(return_visits, "camis", "inspection_date"), "latest-visits"
    )
    model = learner.fit(
        Examples.of(
            return_visits.join(holdout, VISIT_KEY, "left_anti"), FORECAST_INPUTS
        )
    )
    return predict(model, holdout).select(
        *VISIT_KEY, "label", "probability", "prediction"
    )
