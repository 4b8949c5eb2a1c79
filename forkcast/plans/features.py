"""Build the feature table from cleaned records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.dates import date_parts
from forkcast.functions.numbers import inverse_decay
from forkcast.functions.text import equals_flag, pattern_flag
from forkcast.operators.cleaning import fill_remaining_nulls
from forkcast.operators.columns import pack_text_columns, text_columns
from forkcast.operators.history import (
    previous_values,
    prior_class_counts,
    prior_class_ratio,
    prior_class_shares,
    prior_count,
    prior_frequency_distribution,
    prior_rate,
    prior_value_frequency,
    prior_value_share,
)
from forkcast.operators.running import HistoryWindow
from forkcast.operators.skew import Slices, find_slices
from forkcast.operators.trimming import (
    Bounds,
    in_range,
    quantile_bounds,
    trim_outliers,
    within_bounds,
)
from forkcast.presets import Preset
from forkcast.schemas import CRITICAL, NOT_CRITICAL, TIME_ORDER
from forkcast.scratch import materialize

OUTLIER_COLUMNS = (
    "num_inspections",
    "score",
    "critical_to_non_critical_ratio",
    "num_critical",
)
CODE_FREQUENCY = "violation_code_freq"
CODE_SHARE = "violation_code_freq_by_camis"
# Fields that no history feature depends on.
DESCRIPTIVE_FIELDS = ("zipcode", "boro", "cuisine_description", "dba")


class FeatureResult(NamedTuple):
    rows: DataFrame
    bounds: dict[str, Bounds]
    """The bounds applied to each trimmed column."""


def is_critical() -> Column:
    """Return the target label: 1 for a critical violation, otherwise 0."""
    return equals_flag(F.col("critical_flag"), CRITICAL)


def has_violation(preset: Preset) -> Column:
    return pattern_flag(F.col("action"), preset.violation_pattern)


def restaurant_history_window(
    records: DataFrame, slices: Slices | None = None
) -> HistoryWindow:
    """Return a window over each restaurant's preceding records, including those from the same day."""
    return HistoryWindow(records, "camis", TIME_ORDER, slices)


def violation_columns(
    window: HistoryWindow, preset: Preset, violation_flag: Column | None = None
) -> dict[str, Column]:
    """Return columns for the restaurant's prior record count, violation count and violation rate.

    Pass ``violation_flag`` to override ``has_violation`` when the ``action`` column has been dropped.
    """
    violation_flag = has_violation(preset) if violation_flag is None else violation_flag
    return {
        "has_violation": violation_flag,
        "cumulative_violations": window.sum(violation_flag),
        "num_inspections": prior_count(window, preset.first_count),
        "violation_percentage": prior_rate(window, violation_flag, preset.first_count),
    }


def critical_columns(window: HistoryWindow) -> dict[str, Column]:
    """Return the counts, shares and ratio of the restaurant's prior critical and non-critical records."""
    counts = prior_class_counts(window, "critical_flag", (CRITICAL, NOT_CRITICAL))
    shares = prior_class_shares(counts)
    return {
        "num_critical": counts[0],
        "num_not_critical": counts[1],
        "percentage_critical": shares[0],
        "percentage_not_critical": shares[1],
        "critical_to_non_critical_ratio": prior_class_ratio(*counts),
    }


def previous_record_columns(window: HistoryWindow) -> dict[str, Column]:
    """Return lag features: the violation code and critical flag of the restaurant's previous record."""
    prev_code, prev_flag = previous_values(window, ("violation_code", "critical_flag"))
    return {"prev_violation_code": prev_code, "prev_critical": prev_flag}


def code_share_columns(window: HistoryWindow) -> dict[str, Column]:
    """Return the count and share of the restaurant's prior records with the same violation code, plus the total."""
    same_code_count, share = prior_value_share(window, "violation_code")
    return {
        "total_by_camis": window.count(),
        "same_code": same_code_count,
        CODE_SHARE: share,
    }


def with_code_frequency(records: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Add the prior frequency of each record's violation code across all restaurants."""
    return prior_value_frequency(
        records, "violation_code", TIME_ORDER, "prior_uses", CODE_FREQUENCY, slices
    )


def with_restaurant_history(records: DataFrame, preset: Preset) -> DataFrame:
    """Add the restaurant's violation and critical-violation history features."""
    window = restaurant_history_window(records)
    return window.attach(
        {**violation_columns(window, preset), **critical_columns(window)}
    )


def trim_code_frequency_outliers(rows: DataFrame) -> FeatureResult:
    """Drop outliers in decayed code frequency: a code's first occurrences and those with the highest prior counts."""
    return FeatureResult(
        *trim_outliers(materialize(rows, "code-frequency"), [CODE_FREQUENCY])
    )


def derive_history(records: DataFrame, preset: Preset) -> FeatureResult:
    """Compute and materialize the preset's columns and ``OUTLIER_COLUMNS``, before outlier trimming.

    Rows are shuffled once by violation code and once by restaurant. If the preset trims by code frequency, the
    dropped records still count towards the violation and critical history, but not the code share or lag features.
    Date parts and the decayed frequency are computed after the shuffles. If ``action`` is not required, it is
    reduced to a flag before them.
    """
    required_cols = list(dict.fromkeys([*preset.columns, *OUTLIER_COLUMNS]))
    partition_keys = (
        ["camis", "violation_code"]
        if preset.trims_code_frequency or CODE_FREQUENCY in required_cols
        else ["camis"]
    )
    slices = dict(zip(partition_keys, find_slices(records, partition_keys, TIME_ORDER)))
    bounds = {}
    if preset.trims_code_frequency:
        bounds = quantile_bounds(
            prior_frequency_distribution(records, "violation_code", CODE_FREQUENCY),
            [CODE_FREQUENCY],
        )

    columns = date_parts(F.col("inspection_date"), "inspection")
    violation_flag = has_violation(preset)
    records, unpacked_cols = pack_text_columns(
        records.drop(*columns),
        [field for field in DESCRIPTIVE_FIELDS if field in required_cols],
    )
    if "action" not in required_cols:
        records = records.withColumn("_cited", violation_flag).drop("action")
        violation_flag = F.col("_cited")
    if "violation_code" in partition_keys:
        records = with_code_frequency(records, slices["violation_code"]).drop(
            CODE_FREQUENCY
        )
        columns[CODE_FREQUENCY] = inverse_decay(F.col("prior_uses"))
    if bounds and slices["camis"].cuts:
        # Slices of a skewed restaurant key are aggregated in separate passes, which also need the code frequency.
        records = materialize(records, "code-frequency")

    window = restaurant_history_window(records, slices["camis"])
    trimmed_window = (
        window.where(in_range(columns[CODE_FREQUENCY], *bounds[CODE_FREQUENCY]))
        if bounds
        else window
    )
    columns |= violation_columns(window, preset, violation_flag) | critical_columns(
        window
    )
    if "prev_violation_code" in required_cols or "prev_critical" in required_cols:
        columns |= previous_record_columns(trimmed_window)
    if CODE_SHARE in required_cols:
        columns |= code_share_columns(trimmed_window)
    rows = (
        window.attach(columns | unpacked_cols)
        .where(within_bounds(bounds))
        .select(*required_cols)
    )
    if preset.fills_last:
        # The score is the only numeric column that can be null, and outlier trimming drops those rows.
        rows = fill_remaining_nulls(rows, text_columns(rows))
    return FeatureResult(materialize(rows, "history"), bounds)


def select_features(rows: DataFrame, preset: Preset) -> DataFrame:
    """Select the identifiers, the date, the sixteen features and the target, in feature table order."""
    return rows.select(*preset.columns)


def build_features(records: DataFrame, preset: Preset) -> FeatureResult:
    """Build the feature table from cleaned ``records``. Trimmed records still count towards other records' history."""
    history = derive_history(records, preset)
    trimmed, bounds = trim_outliers(history.rows, OUTLIER_COLUMNS)
    return FeatureResult(select_features(trimmed, preset), {**history.bounds, **bounds})
