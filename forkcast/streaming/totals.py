"""Running aggregates maintained in Spark's state store.

There is no watermark because records can arrive months or years late and must still be counted. State is one
row per key, and rows are partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import inverse_decay
from forkcast.operators.cleaning import MISSING, strip_strings
from forkcast.operators.history import prior_class_ratio
from forkcast.plans.cleaning import merge_non_critical, parse_records
from forkcast.plans.features import CODE_FREQUENCY, has_violation, is_critical
from forkcast.presets import DEPLOYED
from forkcast.schemas import NOT_CRITICAL, TIME_ORDER

BOROUGH_MONTH = ("boro", "inspection_year", "inspection_month")


def code_totals(raw: DataFrame) -> DataFrame:
    """Return total and critical record counts per violation code, and the frequency feature for its next record."""
    return (
        strip_strings(raw, ["violation_code", "critical_flag"])
        .where(F.col("violation_code").isNotNull())
        .groupBy("violation_code")
        .agg(
            F.count("*").alias("num_records"),
            F.sum(is_critical()).alias("critical_rows"),
        )
        .withColumn(CODE_FREQUENCY, inverse_decay(F.col("num_records")))
    )


def monthly_totals(raw: DataFrame) -> DataFrame:
    """Return the record count, critical count and critical rate per borough and calendar month."""
    return (
        parse_records(raw)
        .na.fill({"boro": MISSING})
        .groupBy(*BOROUGH_MONTH)
        .agg(
            F.count("*").alias("num_records"),
            F.sum(is_critical()).alias("critical_rows"),
        )
        .withColumn("critical_rate", F.col("critical_rows") / F.col("num_records"))
    )


def restaurant_totals(raw: DataFrame) -> DataFrame:
    """Return each restaurant's running counts, critical ratio, and the date and code of its latest record."""
    num_critical = F.sum(is_critical())
    num_not_critical = F.count_if(F.col("critical_flag") == NOT_CRITICAL)
    latest_record = F.max(F.struct(*TIME_ORDER, "violation_code"))
    return (
        merge_non_critical(parse_records(raw))
        .where(F.col("camis").isNotNull())
        .groupBy("camis")
        .agg(
            F.count("*").alias("num_records"),
            F.sum(has_violation(DEPLOYED)).alias("num_violations"),
            num_critical.alias("num_critical"),
            num_not_critical.alias("num_not_critical"),
            prior_class_ratio(num_critical, num_not_critical).alias(
                "critical_to_non_critical_ratio"
            ),
            latest_record["inspection_date"].alias("last_date"),
            latest_record["violation_code"].alias("last_violation_code"),
        )
    )
