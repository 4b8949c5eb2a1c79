"""Feature pipeline presets for production serving and exploratory analysis."""

from __future__ import annotations

from dataclasses import dataclass, replace

from forkcast.schemas import RECORD_FIELDS, RESTAURANT_ORDER, TIME_ORDER

COLUMN_TYPES = {
    "row_id": "bigint",
    "camis": "string",
    "inspection_date": "timestamp_ntz",
    "score": "double",
    "action": "string",
    "num_inspections": "bigint",
    "violation_percentage": "double",
    "inspection_year": "int",
    "inspection_month": "int",
    "percentage_critical": "double",
    "percentage_not_critical": "double",
    "critical_to_non_critical_ratio": "double",
    "boro": "string",
    "cuisine_description": "string",
    "dba": "string",
    "zipcode": "string",
    "prev_violation_code": "string",
    "prev_critical": "string",
    "violation_code_freq": "double",
    "violation_code_freq_by_camis": "double",
    "critical_flag": "string",
}
"""Data types of all possible feature table columns, in schema order."""

TARGET = "critical_flag"

# Raw fields that every preset needs for trimming, and feature columns that also require the violation code.
_CORE_FIELDS = ("camis", "inspection_date", "action", "critical_flag", "score")
_CODE_DERIVED_COLUMNS = (
    "prev_violation_code",
    "prev_critical",
    "violation_code_freq",
    "violation_code_freq_by_camis",
)


@dataclass(frozen=True)
class Preset:
    """Configuration for one variant of the feature pipeline."""

    name: str
    missing_action: str
    """Fill value for the action of a restaurant that has not been inspected."""
    violation_pattern: str
    """Regular expression matching the actions that count as violations."""
    first_count: int
    """Value of ``num_inspections`` on a restaurant's first record."""
    trims_code_frequency: bool
    """Whether records with an outlier violation code frequency are dropped mid-pipeline."""
    fills_last: bool
    """Whether missing-value tokens are replaced again as a final step."""
    holdout_order: tuple[str, ...]
    """Sort columns for the train/test split. Each name's last row is held out for testing."""
    columns: tuple[str, ...]

    def only(self, *columns: str) -> Preset:
        """Return a preset that produces the same rows but computes only what ``columns`` require."""
        return replace(
            self, columns=tuple(column for column in self.columns if column in columns)
        )

    @property
    def source_fields(self) -> list[str]:
        """The raw fields that the pipeline reads."""
        required = {*_CORE_FIELDS, *self.columns}
        if self.trims_code_frequency or required.intersection(_CODE_DERIVED_COLUMNS):
            required.add("violation_code")
        return [field for field in RECORD_FIELDS if field in required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in self.columns)

    @property
    def features(self) -> list[str]:
        """The sixteen model input columns, in the order used for both training and scoring."""
        return [
            column
            for column in self.columns
            if column not in (*RESTAURANT_ORDER, TARGET)
        ]

    @property
    def text_features(self) -> list[str]:
        return [column for column in self.features if COLUMN_TYPES[column] == "string"]

    @property
    def numeric_features(self) -> list[str]:
        return [column for column in self.features if COLUMN_TYPES[column] != "string"]

    @property
    def whole_features(self) -> list[str]:
        """The features that are integer-valued after categorical encoding."""
        return [column for column in self.features if COLUMN_TYPES[column] != "double"]


DEPLOYED = Preset(
    name="deployed",
    missing_action="Not Yet Inspected",
    violation_pattern="Violations were cited",
    first_count=-1,
    trims_code_frequency=False,
    fills_last=True,
    holdout_order=TIME_ORDER,
    columns=tuple(column for column in COLUMN_TYPES if column != "zipcode"),
)

EXPLORATORY = Preset(
    name="exploratory",
    missing_action="Missing",
    violation_pattern="Violations were cited|Establishment",
    first_count=0,
    trims_code_frequency=True,
    fills_last=False,
    holdout_order=RESTAURANT_ORDER,
    columns=tuple(column for column in COLUMN_TYPES if column != "action"),
)

PRESETS = (DEPLOYED, EXPLORATORY)
