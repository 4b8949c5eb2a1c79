"""Training and publishing the production model."""

import logging
import time
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    build_audited_features,
    publish_features,
    load_updated_records,
)
from forkcast.jobs._reports import report_scores, report_split
from forkcast.jobs.feed import ingest
from forkcast.models.catalog import DEEP_BOOSTING
from forkcast.models.examples import Learner
from forkcast.models.scoring import predict
from forkcast.operators.encoding import fit_encoders
from forkcast.operators.metrics import accuracy, calibration
from forkcast.operators.splits import get_test_rows, split_proportions
from forkcast.plans.design import build_design, build_test_design
from forkcast.plans.experiment import Experiment
from forkcast.presets import DEPLOYED
from forkcast.scratch import materialize, scratch_scope
from forkcast.sources.locations import Location
from forkcast.sources.published import Outputs, Table
from forkcast.sources.releases import Release, ReleaseStore
from forkcast.sources.tables import read_inspections, read_responses

log = logging.getLogger(__name__)
Result = TypeVar("Result")


class TrainingResult(NamedTuple):
    design: DataFrame
    scored: DataFrame
    """The oversampled training rows and the test rows, scored by the new model."""


def train_release(
    outputs: Outputs, stored_features: str, learner: Learner
) -> TrainingResult:
    """Encode, split, oversample, train and evaluate on a stored feature table, then publish the release."""
    releases = ReleaseStore(outputs)
    features = releases.features(stored_features)
    stored_encoders = releases.store_encoders(
        fit_encoders(features, DEPLOYED.text_features)
    )
    design = materialize(
        build_design(features, releases.encoders(stored_encoders), DEPLOYED), "design"
    )
    report_split(outputs, design)
    experiment = Experiment.of(design, DEPLOYED)
    model = learner.fit(experiment.examples)
    scored = materialize(experiment.score(model), "scored")
    report_scores(outputs, scored)
    releases.publish(stored_features, stored_encoders, releases.store_model(model))
    return TrainingResult(design, scored)


def train_deployed_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = DEEP_BOOSTING,
) -> DataFrame:
    """Publish a release trained on the ``inspections`` snapshot and return its scored test rows."""
    outputs = Outputs(spark, out_dir)
    with scratch_scope(spark):
        features = build_audited_features(
            read_inspections(spark, data_dir), DEPLOYED, outputs
        )
        stored_features = ReleaseStore(outputs).store_features(features)
    return get_test_rows(train_release(outputs, stored_features, learner).scored)


def train_from_table(
    spark: SparkSession,
    table_dir: str,
    out_dir: str | None = None,
    learner: Learner = DEEP_BOOSTING,
) -> Release:
    """Train on the feature table published at ``table_dir`` and release it with the new encoders and model."""
    outputs = Outputs(spark, out_dir)
    releases = ReleaseStore(outputs)
    train_release(
        outputs,
        releases.store_features(Table(Location(spark, table_dir)).read()),
        learner,
    )
    return releases.current()


def retrain_from_published(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = DEEP_BOOSTING,
) -> DataFrame:
    """Publish features for the updated records and retrain on that table, so the model reflects the updates.

    Returns every feature row, encoded and scored with the new release after reloading it from storage.
    """
    outputs = Outputs(spark, out_dir)
    publish_features(load_updated_records(spark, data_dir), outputs)
    release = train_from_table(
        spark, outputs.table("features").location.path, outputs.location.path, learner
    )
    scored = predict(
        release.model, build_design(release.features, release.encoders, DEPLOYED)
    )
    dba_code = F.col("dba").cast("bigint").alias("dba_code")
    return scored.select(
        "row_id", "split", "label", dba_code, "probability", "prediction"
    )


def get_or_train_release(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> Release:
    """Return the latest release in ``outputs``, training one first if it is missing or has no model."""
    releases = ReleaseStore(outputs)
    release = releases.current()
    if release is None:
        log.info("No release in %s; training one.", outputs.location.path)
        train_deployed_model(spark, data_dir, outputs.location.path)
    elif release.parts["model"] is None:
        log.info("The release in %s has no model; training one.", outputs.location.path)
        train_release(outputs, release.parts["features"], DEEP_BOOSTING)
    return releases.current()


def model_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the released model's test set probabilities with the observed critical rates, by decile."""
    release = get_or_train_release(spark, data_dir, Outputs(spark, out_dir))
    scored = predict(
        release.model, build_test_design(release.features, release.encoders, DEPLOYED)
    )
    deciles = calibration(
        materialize(scored.select("row_id", "label", "probability"), "scored"),
        groups=10,
    )
    return deciles.withColumnsRenamed(
        {"group": "decile", "positives": "critical_rows", "rate": "critical_rate"}
    )


def _get_source_state(spark: SparkSession, data_dir: str) -> dict:
    """Return a fingerprint of the download log. The log is append-only, so its row count and max ID suffice."""
    num_responses, last_response_id = (
        read_responses(spark, data_dir).agg(F.count("*"), F.max("response_id")).first()
    )
    return {
        "folder": data_dir,
        "responses": num_responses,
        "last_response_id": last_response_id,
    }


def _export_features(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    source_state = _get_source_state(spark, data_dir)
    with scratch_scope(spark):
        features = build_audited_features(
            ingest(read_responses(spark, data_dir), outputs), DEPLOYED, outputs
        )
        return ReleaseStore(outputs).export_features(features, source_state)


def feed_to_feature_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the production features from downloaded pages, export them as CSV and return the reloaded export."""
    outputs = Outputs(spark, out_dir)
    return ReleaseStore(outputs).features(_export_features(spark, data_dir, outputs))


def _run_with_one_retry(task: Callable[[], Result], delay_seconds: float) -> Result:
    try:
        return task()
    except Exception:
        log.exception(
            "A task of the refresh failed; trying once more in %s seconds.",
            delay_seconds,
        )
        time.sleep(delay_seconds)
        return task()


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = DEEP_BOOSTING,
    retry_delay_seconds: float = 30.0,
) -> DataFrame:
    """Run the full refresh, from downloaded pages to a published release, and summarise both splits.

    The job has two tasks, feature export and training, each retried once on failure. If it is interrupted
    between them, the next run resumes from the stored export, unless new pages have arrived since. The
    previous release is served until the new one is complete.
    """
    outputs = Outputs(spark, out_dir)
    stored_features = ReleaseStore(outputs).unreleased_export(
        _get_source_state(spark, data_dir)
    )
    if stored_features is None:
        stored_features = _run_with_one_retry(
            lambda: _export_features(spark, data_dir, outputs), retry_delay_seconds
        )
    design, scored = _run_with_one_retry(
        lambda: train_release(outputs, stored_features, learner), retry_delay_seconds
    )

    split_sizes = split_proportions(design).groupBy("split")
    split_sizes = split_sizes.agg(
        F.sum("num_rows").alias("num_rows"),
        F.sum(F.col("label") * F.col("num_rows")).alias("critical_rows"),
        F.max("split_share").alias("share"),
    )
    split_accuracy = accuracy(scored, "split").select(
        "split", F.col("num_rows").alias("scored_rows"), "accuracy"
    )
    return outputs.publish("refresh_summary", split_sizes.join(split_accuracy, "split"))
