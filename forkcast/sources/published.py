"""Versioned job outputs with atomic commits.

Each write goes to a new Parquet folder, and is then committed by a numbered JSON log entry listing the folders
that make up the table. A job that fails midway leaves the previous version readable, readers never see partial
writes, and nothing is overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkcast.scratch import scratch_path
from forkcast.session import get_parallelism
from forkcast.sources.locations import Location

log = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"
MAX_CHANGE_SETS = 16
MIN_BUCKETS = 16
_BUCKET_COLUMN = "_bucket"


class CommitLog:
    """An append-only log of numbered JSON files. The latest entry is the current state."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._known = sum(name.endswith(".json") for name in folder.child_names())

    def __len__(self) -> int:
        while self._entry(self._known).exists():
            self._known += 1
        return self._known

    def _entry(self, number: int) -> Location:
        return self._folder / f"{number:08d}.json"

    def latest(self) -> Any:
        """Return the latest entry, or None if the log is empty."""
        num_entries = len(self)
        return self._entry(num_entries - 1).read_json() if num_entries else None

    def append(self, entry: Any) -> None:
        self._entry(len(self)).write_json(entry)


def new_folder(parent: Location, prefix: str) -> Location:
    return parent / f"{prefix}-{uuid.uuid4().hex[:12]}"


class Table:
    """A merge-on-read table consisting of a snapshot and subsequent change sets.

    Merging requires a non-null ``key``. For each key, the rows with the highest ``precedence`` values are kept,
    with ties going to the latest merge. Changes can therefore be merged in any order, without reading the table.

    With ``bucket_by``, the snapshot is hash-partitioned on that column, with the bucket count based on the
    session's parallelism.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.location = location
        self._bucket_by = bucket_by
        self._rules = {"key": list(key), "precedence": list(precedence)}
        self._journal = CommitLog(location / "_versions")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def last_batch(self) -> int | None:
        """Return the ID of the most recently merged micro-batch."""
        return (self._journal.latest() or {}).get("batch")

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets that the rows in ``around`` hash to, pruning the other partitions."""
        version = self._journal.latest()
        if version is None:
            raise FileNotFoundError(
                f"No table has been published at {self.location.path}"
            )
        snapshot = self._scan(
            StructType.fromJson(version["schema"]).add(_BUCKET_COLUMN, "integer"),
            [version["snapshot"]],
        )
        if around is None or not version.get("layout"):
            return self._with_changes(snapshot.drop(_BUCKET_COLUMN), version)
        bucket = _bucket(**version["layout"])
        bucket_ids = [row[0] for row in around.select(bucket).distinct().collect()]
        snapshot = snapshot.where(F.col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
            _BUCKET_COLUMN
        )
        return self._with_changes(snapshot, version).where(bucket.isin(bucket_ids))

    def _with_changes(self, snapshot: DataFrame, version: dict) -> DataFrame:
        if not version["changes"]:
            return snapshot
        candidates = self._changes(version)
        unchanged = snapshot.join(candidates, version["key"], "left_anti")
        if version["precedence"]:
            existing = snapshot.where(F.col(version["precedence"][0]).isNotNull())
            existing = existing.join(candidates, version["key"], "left_semi")
            candidates = candidates.unionByName(
                existing.withColumns(
                    {DELETED_COLUMN: F.lit(False), "_version": F.lit(0)}
                )
            )
        changed = _resolve_conflicts(candidates, version).where(~F.col(DELETED_COLUMN))
        return unchanged.select(*snapshot.columns).union(
            changed.select(*snapshot.columns)
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Publish ``rows`` as a new full snapshot and return a scan of the published table."""
        version = {"schema": rows.schema.jsonValue(), "changes": [], "batch": batch}
        if self._bucket_by:
            version["layout"] = {
                "column": self._bucket_by,
                "buckets": max(MIN_BUCKETS, get_parallelism(rows.sparkSession)),
            }
            rows = rows.withColumn(_BUCKET_COLUMN, _bucket(**version["layout"])).hint(
                "rebalance", _BUCKET_COLUMN
            )
        self._journal.append({**version, "snapshot": self._write(rows, "snapshot")})
        return self.read()

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        """Upsert ``changes``, replacing all rows for each key. A true ``DELETED_COLUMN`` deletes the key instead.

        Only the changes are written. At ``MAX_CHANGE_SETS`` change sets, they are compacted into a single set,
        or into the snapshot if they total at least a quarter of its size.
        """
        if not self._rules["key"]:
            raise ValueError(f"Merging into {self.location.path} needs a key.")
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        version = self._journal.latest()
        if version is None:
            self.replace(
                changes.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN), batch
            )
            return
        change_set = self._write(
            changes.withColumn("_version", F.lit(len(self._journal))), "changes"
        )
        version = {
            **version,
            **self._rules,
            "changes": [*version["changes"], change_set],
            "batch": batch,
        }
        self._journal.append(version)
        if len(version["changes"]) >= MAX_CHANGE_SETS:
            self._compact(version)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference, for a retention job to expire."""
        version = self._journal.latest() or {"snapshot": None, "changes": []}
        unreferenced = set(self.location.child_names()) - {
            version["snapshot"],
            *version["changes"],
        }
        return sorted(
            f"{self.location.path}/{name}"
            for name in unreferenced
            if not name.startswith("_")
        )

    def _compact(self, version: dict) -> None:
        changed_bytes = sum(
            (self.location / name).size() for name in version["changes"]
        )
        if 4 * changed_bytes >= (self.location / version["snapshot"]).size():
            self.replace(self.read(), version["batch"])
        else:
            compacted = self._write(
                _resolve_conflicts(self._changes(version), version), "changes"
            )
            self._journal.append({**version, "changes": [compacted]})

    def _changes(self, version: dict) -> DataFrame:
        schema = (
            StructType.fromJson(version["schema"])
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "integer")
        )
        return self._scan(schema, version["changes"])

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.location.spark.read.schema(schema).parquet(
            *(f"{self.location.path}/{name}" for name in folders)
        )

    def _write(self, rows: DataFrame, kind: str) -> str:
        folder = new_folder(self.location, kind)
        rows.write.parquet(
            folder.path,
            partitionBy=_BUCKET_COLUMN if _BUCKET_COLUMN in rows.columns else None,
        )
        return folder.name


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def _resolve_conflicts(candidates: DataFrame, version: dict) -> DataFrame:
    precedence_window = Window.partitionBy(*version["key"]).orderBy(
        *map(F.desc, [*version["precedence"], "_version"])
    )
    return (
        candidates.withColumn("_rank", F.rank().over(precedence_window))
        .where("_rank = 1")
        .drop("_rank")
    )


class Outputs:
    """The output folder for a job's published tables and reports."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.location = Location(spark, out_dir or scratch_path(spark, "outputs"))

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        precedence: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> Table:
        return Table(self.location / name, key, precedence, bucket_by)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table ``name`` and return a scan of the published table."""
        return self.table(name).replace(rows)

    def report(self, name: str, metrics: Any) -> None:
        """Log ``metrics`` and store them as JSON under ``reports/<name>``."""
        log.info("%s: %s", name, json.dumps(metrics))
        CommitLog(self.location / "reports" / name).append(metrics)

    def report_rows(self, name: str, summary: DataFrame) -> None:
        """Collect ``summary`` to the driver and report it. Use only for aggregates with a small, fixed row count."""
        self.report(name, [row.asDict() for row in summary.collect()])

    def read_report(self, name: str) -> Any:
        return CommitLog(self.location / "reports" / name).latest()
