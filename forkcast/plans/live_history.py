"""History features that can be updated incrementally.

Nothing is imputed or trimmed, so a change affects only its own restaurant, and only from its date onwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import equals_flag
from forkcast.operators.joins import lookup_join
from forkcast.operators.profiles import get_latest_records
from forkcast.plans.cleaning import merge_non_critical, parse_records
from forkcast.plans.features import previous_record_columns, restaurant_history_window
from forkcast.schemas import CRITICAL, NOT_CRITICAL, TIME_ORDER
from forkcast.scratch import materialize

_RECORD_COLUMNS = [
    "row_id",
    "camis",
    "inspection_date",
    "violation_code",
    "critical_flag",
]
_COUNT_COLUMNS = ["num_inspections", "num_critical", "num_not_critical"]
_DERIVED_COLUMNS = [*_COUNT_COLUMNS, "prev_violation_code", "prev_critical"]

HISTORY_COLUMNS = ["camis", "inspection_date", *_DERIVED_COLUMNS]
"""Columns exposed to consumers. Each row also stores its violation code and critical flag, used to derive later rows."""


def select_history_records(raw: DataFrame) -> DataFrame:
    """Parse raw records and keep those with a restaurant ID and a valid date. Also works on streaming DataFrames."""
    return (
        merge_non_critical(parse_records(raw))
        .where(F.col("camis").isNotNull())
        .select(*_RECORD_COLUMNS)
    )


def build_history(records: DataFrame) -> DataFrame:
    """Compute the history columns. A row that already has counts seeds the running totals for later rows."""
    flag = F.col("critical_flag")
    increments = dict(
        zip(
            _COUNT_COLUMNS,
            (F.lit(1), equals_flag(flag, CRITICAL), equals_flag(flag, NOT_CRITICAL)),
        )
    )

    def get_seed_count(col: str) -> Column:
        return F.coalesce(col, F.lit(0)) if col in records.columns else F.lit(0)

    window = restaurant_history_window(records)
    counts = {
        col: window.sum(increments[col] + get_seed_count(col)) for col in _COUNT_COLUMNS
    }
    return window.attach({**counts, **previous_record_columns(window)})


def history_changes(
    history: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the changes to merge into ``history``, given the ``added`` records and the ``removed`` history rows.

    Each restaurant is recomputed from its earliest change onwards, seeded with the counts of the last row
    before it. ``change`` is 'insert', 'update' or 'delete', or null if only the stored code or flag differs.
    """
    sort_key = F.struct(*TIME_ORDER)
    removed = (history.limit(0) if removed is None else removed).select(
        *_RECORD_COLUMNS
    )
    first_changes = (
        removed.unionByName(added)
        .groupBy("camis")
        .agg(F.min(sort_key).alias("first_change"))
    )
    affected = lookup_join(
        history, materialize(first_changes, "first-changes"), "camis", "row_id", "inner"
    )
    # Each stale row forms its own group, while a restaurant's earlier rows share a group and are reduced to the latest.
    keyed = affected.withColumn(
        "stale_id", F.when(sort_key >= F.col("first_change"), F.col("row_id"))
    )
    stale_and_seeds = materialize(
        get_latest_records(keyed, ["camis", "stale_id"], TIME_ORDER), "touched-history"
    )
    stale = stale_and_seeds.where(F.col("stale_id").isNotNull())
    seeds = stale_and_seeds.where(F.col("stale_id").isNull())

    records = (
        stale.join(removed, "row_id", "left_anti")
        .select(*_RECORD_COLUMNS)
        .unionByName(added)
        .unionByName(
            seeds.select(
                *_RECORD_COLUMNS, *_COUNT_COLUMNS, F.lit(True).alias("is_seed")
            ),
            allowMissingColumns=True,
        )
    )
    return _diff_history(
        stale,
        build_history(materialize(records, "changed-records")).where(
            F.col("is_seed").isNull()
        ),
    )


def _diff_history(old: DataFrame, new: DataFrame) -> DataFrame:
    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        history_struct = F.struct(*HISTORY_COLUMNS).alias("seen")
        return df.select(
            "row_id",
            F.struct(history_struct, "violation_code", "critical_flag").alias(name),
        )

    joined = pack_as_struct(old, "old").join(
        pack_as_struct(new, "new"), "row_id", "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old.seen") != F.col("new.seen"), "update")
    )
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "row_id",
        change_type.alias("change"),
        "new.seen.*",
        "new.violation_code",
        "new.critical_flag",
    )
