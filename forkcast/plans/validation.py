"""Data quality checks for raw values that cleaning would silently impute, pass through or reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.dates import parse_timestamp
from forkcast.functions.numbers import parse_number
from forkcast.functions.text import strip
from forkcast.operators.cleaning import MISSING_TOKENS
from forkcast.operators.profiling import repeated_rows
from forkcast.plans.cleaning import GRADE_BANDS, PENDING_GRADES
from forkcast.schemas import CRITICAL, NOT_APPLICABLE, NOT_CRITICAL, RECORD_FIELDS

# Maximum scores for grades A and B, as documented for users. Imputation treats 27 as a C instead.
BEST_GRADE_LIMITS = {"A": 13, "B": 27}


def _field_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it."""

    def stripped_text(field: str) -> Column:
        return F.coalesce(strip(F.col(field)), F.lit(""))

    return {
        "missing_camis": stripped_text("camis").isin("", *MISSING_TOKENS),
        "missing_name": stripped_text("dba").isin("", *MISSING_TOKENS),
        "bad_date": parse_timestamp(stripped_text("inspection_date")).isNull(),
        "unknown_flag": ~stripped_text("critical_flag").isin(
            CRITICAL, NOT_CRITICAL, NOT_APPLICABLE
        ),
        "unknown_grade": F.col("grade").isNotNull()
        & ~stripped_text("grade").isin(*GRADE_BANDS, *PENDING_GRADES),
        "bad_score": F.col("score").isNotNull() & parse_number(F.col("score")).isNull(),
    }


def find_rule_violations(raw: DataFrame) -> DataFrame:
    """Return one ``(row_id, rule)`` row per violation. 'repeat' flags a duplicate of a record with a lower ID."""
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in _field_rules().items())
    )
    violations = raw.select("row_id", F.explode(failed_rules).alias("rule")).where(
        F.col("rule").isNotNull()
    )
    return violations.union(
        repeated_rows(raw, RECORD_FIELDS, "row_id").withColumn("rule", F.lit("repeat"))
    )


def compare_grades_to_scores(raw: DataFrame) -> DataFrame:
    """Count the records with a letter grade and a score, by recorded ``grade`` and score-derived ``earned_grade``."""
    score, grade = F.col("score"), F.col("grade")
    earned_grade = F.coalesce(
        *(
            F.when(score <= limit, letter)
            for letter, limit in BEST_GRADE_LIMITS.items()
        ),
        F.lit("C")
    )
    return (
        raw.select(strip(grade).alias("grade"), parse_number(score).alias("score"))
        .where(grade.isin(*GRADE_BANDS) & score.isNotNull())
        .groupBy(grade, earned_grade.alias("earned_grade"))
        .agg(F.count("*").alias("num_records"))
        .withColumn("agrees", grade == F.col("earned_grade"))
    )
