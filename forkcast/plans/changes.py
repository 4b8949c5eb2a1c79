"""Change data capture: apply new, late, corrected and withdrawn records to a snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import flag_members, lookup_join
from forkcast.operators.profiles import get_latest_records
from forkcast.operators.running import number_rows
from forkcast.plans.cleaning import parse_records
from forkcast.plans.features import is_critical
from forkcast.schemas import RECORD_FIELDS, TIME_ORDER
from forkcast.scratch import materialize

CHANGE_ORDER = ("changed_at", "update_id")
# Records that match on these fields are versions of the same citation.
CITATION_KEY = ("camis", "inspection_date", "violation_code")


def deciding_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record, regardless of arrival order or duplicates."""
    return get_latest_records(updates, "row_id", CHANGE_ORDER)


def get_surviving_records(changes: DataFrame) -> DataFrame:
    """Return the records that are not withdrawn. ``changes`` must have one row per record."""
    return changes.where(~F.col("withdrawn")).select("row_id", *RECORD_FIELDS)


def apply_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = (
        flag_members(snapshot, updates, "row_id", "_changed")
        .where(~F.col("_changed"))
        .drop("_changed")
    )
    return unchanged.unionByName(get_surviving_records(deciding_updates(updates)))


def added_records(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the records that ``updates`` would insert into ``snapshot``."""
    return get_surviving_records(deciding_updates(updates)).join(
        snapshot, "row_id", "left_anti"
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots, returning one row per record whose ``change`` is 'added', 'removed' or 'corrected'.

    ``row_id`` is only a sort key within a snapshot. Records with identical raw fields are matched one-to-one in that
    order and treated as unchanged. The rest are matched in the same way on ``CITATION_KEY``. Each output row holds
    the new record, or the old one if it was removed.
    """
    record = F.struct(*RECORD_FIELDS).alias("record")
    is_new = F.col("is_new")
    combined = old.select("row_id", record, F.lit(False).alias("is_new")).union(
        new.select("row_id", record, F.lit(True))
    )
    counts = combined.groupBy("record").agg(
        F.count_if(~is_new).alias("before"), F.count_if(is_new).alias("after")
    )
    mismatches = counts.where("before <> after").select(
        "record", F.least("before", "after").alias("unchanged")
    )
    candidates = materialize(
        lookup_join(
            combined, materialize(mismatches, "uneven"), "record", "row_id", "inner"
        ),
        "suspects",
    )
    unmatched = number_rows(candidates, "row_id", "place", ["record", "is_new"]).where(
        "place >= unchanged"
    )

    citation_key = F.struct(*(f"record.{field}" for field in CITATION_KEY)).alias(
        "citation"
    )
    unmatched = materialize(
        unmatched.select("row_id", "record", "is_new", citation_key), "left-over"
    )
    version = F.struct("row_id", "record")
    pairs = (
        number_rows(unmatched, "row_id", "place", ["citation", "is_new"])
        .groupBy("citation", "place")
        .agg(
            F.max(F.when(~is_new, version)).alias("old"),
            F.max(F.when(is_new, version)).alias("new"),
        )
    )
    before = F.col("old")
    after = F.col("new")
    latest = F.coalesce("new", "old")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("corrected")
    )
    field_diffs = (
        F.when(~before["record"][name].eqNullSafe(after["record"][name]), name)
        for name in RECORD_FIELDS
    )
    changed_fields = F.when(
        change_type == "corrected", F.array_compact(F.array(*field_diffs))
    ).otherwise(F.array())
    return pairs.select(
        change_type.alias("change"),
        latest["row_id"].alias("row_id"),
        before["row_id"].alias("old_row_id"),
        changed_fields.alias("changed_fields"),
        *(latest["record"][field].alias(field) for field in RECORD_FIELDS),
    )


def snapshot_to_ledger(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to a ledger, which tracks the last change applied to each record (initially null).

    Withdrawn records stay in the ledger as tombstones, so a late-arriving older change cannot restore them.
    """
    null_metadata = {
        "changed_at": F.lit(None).cast("timestamp"),
        "update_id": F.lit(None).cast("bigint"),
    }
    return snapshot.withColumns({**null_metadata, "withdrawn": F.lit(False)})


def next_records(features: DataFrame, added: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``label`` of the first record added for each ``dba`` after its last date in ``features``."""
    latest_dates = materialize(
        features.groupBy("dba").agg(F.max("inspection_date").alias("served_until")),
        "served",
    )
    outcomes = materialize(
        parse_records(added).select("dba", *TIME_ORDER, "critical_flag"), "added"
    )
    joined = lookup_join(outcomes, latest_dates, "dba", "row_id", "inner")
    return (
        joined.where(F.col("inspection_date") > F.col("served_until"))
        .groupBy("dba")
        .agg(F.min(F.struct(*TIME_ORDER, is_critical().alias("label"))).alias("first"))
        .select("dba", "first.row_id", "first.label")
    )
