"""Jobs that apply a batch of changes to stored tables and report their impact."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.jobs._inputs import (
    load_features,
    features_of,
    publish_features,
    get_serving_encoders,
    load_updated_records,
)
from forkcast.operators.columns import value_counts
from forkcast.operators.encoding import (
    ENTRY_KEY,
    apply_encoders,
    compare_encoders,
    assign_codes,
)
from forkcast.plans.changes import (
    CHANGE_ORDER,
    snapshot_to_ledger,
    compare_snapshots,
    deciding_updates,
    get_surviving_records,
)
from forkcast.plans.live_history import (
    HISTORY_COLUMNS,
    build_history,
    history_changes,
    select_history_records,
)
from forkcast.presets import DEPLOYED, Preset
from forkcast.scratch import materialize
from forkcast.session import run_concurrently
from forkcast.sources.published import DELETED_COLUMN, Outputs, Table
from forkcast.sources.tables import read_inspections, read_updates


def get_or_create_ledger(spark: SparkSession, data_dir: str, outputs: Outputs) -> Table:
    """Return the ``ledger`` table of raw records, initializing it from the snapshot on the first run."""
    ledger = outputs.table("ledger", ["row_id"], precedence=CHANGE_ORDER)
    if not ledger.exists():
        ledger.replace(snapshot_to_ledger(read_inspections(spark, data_dir)))
    return ledger


def merge_inspection_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late, corrected and deleted records into the stored snapshot and return the active records."""
    ledger = get_or_create_ledger(spark, data_dir, Outputs(spark, out_dir))
    ledger.merge(deciding_updates(read_updates(spark, data_dir)))
    return get_surviving_records(ledger.read())


def incremental_history_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a batch of changes to the ``history`` table and return the changed rows."""
    history = Outputs(spark, out_dir).table("history", ["row_id"])
    if not history.exists():
        history.replace(
            build_history(
                materialize(
                    select_history_records(read_inspections(spark, data_dir)), "records"
                )
            )
        )
    latest_updates = materialize(
        deciding_updates(read_updates(spark, data_dir)), "deciding-updates"
    )
    upserts = select_history_records(get_surviving_records(latest_updates))
    stale_rows = materialize(
        history.read().join(latest_updates, "row_id", "left_semi"), "outdated-history"
    )
    changes = materialize(
        history_changes(history.read(), upserts, stale_rows), "history-changes"
    )
    history.merge(
        changes.withColumn(DELETED_COLUMN, F.col("change").eqNullSafe("delete")).drop(
            "change"
        )
    )
    return changes.where(F.col("change").isNotNull()).select(
        "row_id", "change", *HISTORY_COLUMNS
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two snapshots by content alone to find added, removed and corrected records."""
    return compare_snapshots(
        read_inspections(spark, data_dir), load_updated_records(spark, data_dir)
    )


def rebuild_with_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the published ``features`` table with a full rebuild from the updated snapshot and return it.

    If the table does not exist, it is first built from the initial snapshot. It stays readable until the swap.
    """
    outputs = Outputs(spark, out_dir)
    if not outputs.table("features").exists():
        publish_features(read_inspections(spark, data_dir), outputs)
    return publish_features(load_updated_records(spark, data_dir), outputs)


def _load_encoders_and_updated_features(
    spark: SparkSession, data_dir: str, outputs: Outputs, preset: Preset
) -> list[DataFrame]:
    """Return the serving encoders (fitted on the initial snapshot if missing) and the updated snapshot's features."""

    def load_encoders() -> DataFrame:
        text_preset = DEPLOYED.only(*DEPLOYED.text_features)
        return get_serving_encoders(
            outputs, lambda: load_features(spark, data_dir, text_preset)
        )

    def build_updated_features() -> DataFrame:
        return features_of(load_updated_records(spark, data_dir), preset)

    return run_concurrently(spark, load_encoders, build_updated_features)


def encoder_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report codes that the next refresh would add, remove or reassign, skewing the previous model's inputs."""
    text_cols = DEPLOYED.text_features
    old_encoders, features = _load_encoders_and_updated_features(
        spark, data_dir, Outputs(spark, out_dir), DEPLOYED.only(*text_cols)
    )
    drift = compare_encoders(
        old_encoders, assign_codes(value_counts(features, text_cols))
    )
    return drift.na.fill({"num_rows": 0}).select(
        *ENTRY_KEY, "old_code", "new_code", "status", "num_rows"
    )


def encode_new_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode records that arrived after training. Those with unseen values are written to ``quarantined_unseen``."""
    outputs = Outputs(spark, out_dir)
    encoders, features = _load_encoders_and_updated_features(
        spark, data_dir, outputs, DEPLOYED
    )
    text_cols = DEPLOYED.text_features
    new_records = materialize(
        features.join(read_inspections(spark, data_dir), "row_id", "left_anti"),
        "new-records",
    )
    num_unseen = reduce(
        operator.add, (F.col(col).isNull().cast("int") for col in text_cols)
    )
    encoded = apply_encoders(
        new_records.select("row_id", *text_cols),
        encoders,
        text_cols,
        "row_id",
        unseen="null",
    )
    encoded = materialize(
        encoded.withColumns({"num_unseen": num_unseen, "accepted": num_unseen == 0}),
        "encoded",
    )
    outputs.publish(
        "quarantined_unseen",
        new_records.join(encoded.where(~F.col("accepted")), "row_id", "left_semi"),
    )
    return encoded
