"""Recency-weighted name profiles, updated incrementally between refreshes.

The table stores a fixed-size summary per name: totals, the latest non-null score and the latest ten rows.
Summaries can be merged in any order, so each micro-batch is aggregated in parallel and then merged with the
stored summaries for the same names. A stateful function would instead send all rows for a restaurant chain
to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forkcast.functions.numbers import blend_with_mean
from forkcast.functions.text import array_mode
from forkcast.operators.profiles import LATEST_WEIGHT, RECENT_ROWS, last_n
from forkcast.plans.cleaning import parse_records
from forkcast.schemas import TIME_ORDER
from forkcast.sources.published import Table
from forkcast.streaming.sink import merge_into

_TEXT_COLUMNS = ("action", "boro", "cuisine_description")
PROFILE_COLUMNS = ("dba", "num_records", "score", *_TEXT_COLUMNS)


def _summarize(records: DataFrame) -> DataFrame:
    score = F.col("score")
    totals = records.groupBy("dba").agg(
        F.count("*").alias("num_records"),
        F.count(score).alias("num_scores"),
        F.sum(score).alias("score_sum"),
        F.max(F.when(score.isNotNull(), F.struct(*TIME_ORDER, score))).alias(
            "last_scored"
        ),
    )
    recent = last_n(records, "dba", TIME_ORDER).groupBy("dba")
    return totals.join(
        recent.agg(
            F.collect_list(F.struct(*TIME_ORDER, *_TEXT_COLUMNS)).alias("recent")
        ),
        "dba",
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summaries for each name (at most two) and derive its profile columns."""
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    merged = summaries.groupBy("dba").agg(
        *(F.sum(col).alias(col) for col in ("num_records", "num_scores", "score_sum")),
        F.max("last_scored").alias("last_scored"),
        F.slice(newest_first, 1, RECENT_ROWS).alias("recent"),
    )
    score = blend_with_mean(
        F.col("last_scored.score"),
        F.try_divide("score_sum", "num_scores"),
        LATEST_WEIGHT,
    )
    return merged.withColumns(
        {
            "score": score,
            **{col: array_mode(F.col("recent")[col]) for col in _TEXT_COLUMNS},
        }
    )


def maintain_profiles(table: Table, raw: DataFrame) -> DataStreamWriter:
    """Upsert profiles into ``table``, keyed by ``dba``, from a stream of raw records."""

    def compute_updated_profiles(records: DataFrame) -> DataFrame:
        summaries = _summarize(records)
        if table.exists():
            existing = table.read(around=records).join(
                records.select("dba").distinct(), "dba", "left_semi"
            )
            summaries = summaries.union(existing.select(*summaries.columns))
        return _merge_summaries(summaries)

    parsed = parse_records(raw).where(F.col("dba").isNotNull())
    return merge_into(
        table,
        parsed.select("dba", *TIME_ORDER, "score", *_TEXT_COLUMNS),
        compute_updated_profiles,
    )
