"""Input loading and preparation steps shared across jobs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from forkcast.operators.encoding import fit_encoders
from forkcast.operators.trimming import Bounds
from forkcast.plans.changes import apply_updates
from forkcast.plans.cleaning import clean_records
from forkcast.plans.design import build_design
from forkcast.plans.features import build_features
from forkcast.presets import DEPLOYED, Preset
from forkcast.schemas import RECORD_FIELDS
from forkcast.scratch import materialize_with_cleanup, materialize, scratch_scope
from forkcast.sources.published import Outputs
from forkcast.sources.releases import ReleaseStore
from forkcast.sources.tables import read_inspections, read_updates


def load_cleaned_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Load and clean the inspections, keeping the inspection date and only the requested ``fields``."""
    return clean_records(read_inspections(spark, data_dir), fields).records


def load_updated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all updates to the raw inspections and materialize the new snapshot."""
    return materialize(
        apply_updates(read_inspections(spark, data_dir), read_updates(spark, data_dir)),
        "snapshot",
    )


def features_of(raw: DataFrame, preset: Preset) -> DataFrame:
    return build_features(
        clean_records(raw, preset.source_fields, preset).records, preset
    ).rows


def load_features(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return features_of(read_inspections(spark, data_dir), preset)


def report_bounds(outputs: Outputs, bounds_by_column: Mapping[str, Bounds]) -> None:
    outputs.report(
        "trim_bounds",
        {column: bounds._asdict() for column, bounds in bounds_by_column.items()},
    )


def build_audited_features(
    raw: DataFrame, preset: Preset, outputs: Outputs
) -> DataFrame:
    """Like ``features_of``, but also quarantine records without a valid date and report the trim bounds."""
    cleaned = clean_records(raw, preset.source_fields, preset, whole_rejects=True)
    outputs.publish("quarantined_dates", cleaned.rejected)
    features = build_features(cleaned.records, preset)
    report_bounds(outputs, features.bounds)
    return features.rows


def publish_features(raw: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite the production ``features`` table with features built from ``raw``, then read it back."""
    with scratch_scope(raw.sparkSession):
        return outputs.publish(
            "features", build_audited_features(raw, DEPLOYED, outputs)
        )


def get_serving_features(
    spark: SparkSession, data_dir: str, outputs: Outputs, preset: Preset = DEPLOYED
) -> DataFrame:
    """Return the current release's features, falling back to the published table. Build them if neither exists."""
    release = ReleaseStore(outputs).current()
    table = outputs.table("features")
    if release or table.exists():
        return (release.features if release else table.read()).select(*preset.columns)
    return load_features(spark, data_dir, preset)


def get_serving_encoders(
    outputs: Outputs, features: Callable[[], DataFrame]
) -> DataFrame:
    """Return the current release's encoders, falling back to the published table. Fit and publish them if missing."""
    if release := ReleaseStore(outputs).current():
        return release.encoders
    table = outputs.table("encoders")
    return (
        table.read()
        if table.exists()
        else table.replace(fit_encoders(features(), DEPLOYED.text_features))
    )


def build_design_matrix(features: DataFrame, preset: Preset) -> DataFrame:
    """Build the design matrix, fitting the encoders on all rows of ``features``."""
    return build_design(
        features,
        materialize(fit_encoders(features, preset.text_features), "encoders"),
        preset,
    )


def materialize_design_matrix(
    spark: SparkSession, data_dir: str, preset: Preset
) -> DataFrame:
    return materialize_with_cleanup(
        spark,
        "design",
        lambda: build_design_matrix(load_features(spark, data_dir, preset), preset),
    )
