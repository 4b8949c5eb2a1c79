"""Clean raw records: impute missing values, strip whitespace and reject unparseable dates."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.dates import date_parts, parse_timestamp
from forkcast.operators.cleaning import (
    coerce_numeric,
    column_modes,
    fill_constants,
    impute_by_band,
    normalize_missing,
    recode_values,
    strip_strings,
)
from forkcast.operators.skew import ensure_min_partitions
from forkcast.presets import DEPLOYED, Preset
from forkcast.schemas import NOT_APPLICABLE, NOT_CRITICAL, RECORD_FIELDS
from forkcast.scratch import materialize
from forkcast.session import run_concurrently

# The score range for each letter grade, and the placeholder grades used while a grade is pending.
GRADE_BANDS = {"A": (0, 14), "B": (14, 27), "C": (27, math.inf)}
PENDING_GRADES = ("N", "Z", "P")
OTHER_CUISINE = "Other"


class CleaningResult(NamedTuple):
    records: DataFrame
    rejected: DataFrame
    """Records without a valid date, with their original raw values."""


def fill_scores(raw: DataFrame) -> DataFrame:
    """Parse ``score`` and impute missing values, recording the imputation method in ``origin``.

    Graded records get the median of their grade's score range ('band'), ungraded records get the median of all
    scores ('overall'), and any others get the column median after those two steps ('rest').
    """
    parsed = coerce_numeric(raw, "score")
    return impute_by_band(
        parsed,
        "score",
        "grade",
        GRADE_BANDS,
        PENDING_GRADES,
        origin="origin",
        fill_rest=True,
    )


def merge_non_critical(records: DataFrame) -> DataFrame:
    """Recode ``NOT_APPLICABLE`` as ``NOT_CRITICAL``, since an inspection with no violations has no critical ones."""
    return recode_values(records, "critical_flag", {NOT_APPLICABLE: NOT_CRITICAL})


def _with_date_parts(records: DataFrame) -> DataFrame:
    return records.withColumns(date_parts(F.col("inspection_date"), "inspection"))


def clean_records(
    raw: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    preset: Preset = DEPLOYED,
    whole_rejects: bool = False,
) -> CleaningResult:
    """Clean ``inspection_date`` and the given ``fields``. A field's result does not depend on which others are selected.

    Step order matters: modes are computed before whitespace is stripped, and records with an invalid date
    contribute to medians and modes before they are rejected. With ``whole_rejects``, rejected records keep
    all their raw fields, not just the selected ones.
    """
    fields = [
        field
        for field in RECORD_FIELDS
        if field in fields or field == "inspection_date"
    ]
    text_fields = [field for field in fields if field != "score"]
    defaults = {"action": preset.missing_action, "cuisine_description": OTHER_CUISINE}

    df = raw.withColumn("_raw", F.struct(*(RECORD_FIELDS if whole_rejects else fields)))
    df, modes = run_concurrently(
        raw.sparkSession,
        lambda: fill_scores(df) if "score" in fields else df,
        lambda: column_modes(
            raw, [field for field in text_fields if field not in defaults]
        ),
    )
    df = fill_constants(df, {field: (modes | defaults)[field] for field in text_fields})
    df = strip_strings(
        normalize_missing(ensure_min_partitions(df, "row_id"), text_fields), text_fields
    )
    if "critical_flag" in fields:
        df = merge_non_critical(df)
    df = df.withColumn("inspection_date", parse_timestamp(F.col("inspection_date")))

    invalid_date = F.col("inspection_date").isNull()
    cleaned = materialize(
        df.select("row_id", *fields, F.when(invalid_date, F.col("_raw")).alias("_raw")),
        "cleaned",
    )
    return CleaningResult(
        records=_with_date_parts(cleaned.where(~invalid_date).drop("_raw")),
        rejected=cleaned.where(invalid_date).select("row_id", "_raw.*"),
    )


def parse_records(raw: DataFrame) -> DataFrame:
    """Strip whitespace, parse the score and date, and drop records with an invalid date. Nothing is imputed.

    No step needs table-wide statistics, so this also works on streaming DataFrames.
    """
    df = strip_strings(coerce_numeric(raw, "score"), RECORD_FIELDS)
    df = df.withColumn("inspection_date", parse_timestamp(F.col("inspection_date")))
    return _with_date_parts(df.where(F.col("inspection_date").isNotNull()))
