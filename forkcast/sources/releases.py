"""Versioned releases that atomically publish a feature table, its encoders and its model.

Adding one category shifts all subsequent codes, so a model is only valid with the encoders it was trained with.
Each artifact is written to a new directory, and a release becomes visible once a single commit log entry
references all of them. A release without a model supports lookups but not predictions.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from forkcast.models.scoring import Model
from forkcast.models.storage import load_model, save_model
from forkcast.operators.encoding import fit_encoders
from forkcast.presets import DEPLOYED
from forkcast.sources.locations import Location
from forkcast.sources.published import CommitLog, Outputs, new_folder
from forkcast.sources.text_files import read_features_csv, write_features_csv

ENCODER_SCHEMA = "column_name string, value string, code bigint"
_CSV_FEATURES = "features-csv"


def save_encoders(encoders: DataFrame, folder: Location) -> None:
    """Write encoders to a new directory, partitioned by column name so reads can prune other columns' codes."""
    encoders.write.partitionBy("column_name").parquet(folder.path)


def load_encoders(folder: Location) -> DataFrame:
    return (
        folder.spark.read.schema(ENCODER_SCHEMA)
        .parquet(folder.path)
        .select("column_name", "value", "code")
    )


class ReleaseStore:
    """Manages the releases in an output directory. The ``store_*`` methods return the saved artifact's name."""

    def __init__(self, outputs: Outputs):
        self.location = outputs.location / "releases"
        self._journal = CommitLog(self.location / "_published")
        self._exports = CommitLog(self.location / "_exports")

    def store_features(self, features: DataFrame) -> str:
        folder = new_folder(self.location, "features")
        features.write.parquet(folder.path)
        return folder.name

    def export_features(self, features: DataFrame, source: dict) -> str:
        """Write the features as CSV and commit them as the latest export. ``source`` records their lineage."""
        folder = new_folder(self.location, _CSV_FEATURES)
        write_features_csv(features, folder.path)
        self._exports.append({"features": folder.name, "source": source})
        return folder.name

    def unreleased_export(self, source: dict) -> str | None:
        """Return the latest export's name if it was built from ``source`` and is not in the current release."""
        latest_export = self._exports.latest()
        latest_release = self._journal.latest() or {}
        if (
            latest_export
            and latest_export["source"] == source
            and latest_export["features"] != latest_release.get("features")
        ):
            return latest_export["features"]
        return None

    def features(self, name: str) -> DataFrame:
        spark = self.location.spark
        path = (self.location / name).path
        if name.startswith(_CSV_FEATURES):
            return read_features_csv(spark, path, DEPLOYED.schema)
        return spark.read.schema(DEPLOYED.schema).parquet(path)

    def store_encoders(self, encoders: DataFrame) -> str:
        folder = new_folder(self.location, "encoders")
        save_encoders(encoders, folder)
        return folder.name

    def encoders(self, name: str) -> DataFrame:
        return load_encoders(self.location / name)

    def store_model(self, model: Model) -> str:
        folder = new_folder(self.location, "model")
        save_model(model, folder)
        return folder.name

    def publish(
        self, features: str, encoders: str, model: str | None = None
    ) -> "Release":
        parts = {"features": features, "encoders": encoders, "model": model}
        self._journal.append(parts)
        return Release(self, parts)

    def publish_for_lookups(self, features: DataFrame) -> "Release":
        """Publish a feature table and the encoders fitted on it, without a model."""
        name = self.store_features(features)
        return self.publish(
            name,
            self.store_encoders(
                fit_encoders(self.features(name), DEPLOYED.text_features)
            ),
        )

    def current(self) -> "Release | None":
        parts = self._journal.latest()
        return Release(self, parts) if parts else None


@dataclass(frozen=True)
class Release:
    """A published release whose artifacts are loaded lazily from storage."""

    releases: ReleaseStore
    parts: dict[str, str]

    @cached_property
    def features(self) -> DataFrame:
        return self.releases.features(self.parts["features"])

    @cached_property
    def encoders(self) -> DataFrame:
        return self.releases.encoders(self.parts["encoders"])

    @cached_property
    def model(self) -> Model:
        return load_model(self.releases.location / self.parts["model"])
