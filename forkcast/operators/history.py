"""History features computed from an entity's prior rows. The current row is always excluded.

The expressions are built on a ``HistoryWindow``, so any number of them share one shuffle and one sort.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import inverse_decay, safe_divide
from forkcast.functions.text import equals_flag
from forkcast.operators.columns import ColumnNames
from forkcast.operators.running import HistoryWindow
from forkcast.operators.skew import Slices
from forkcast.scratch import materialize
from forkcast.session import get_parallelism

COUNTS_PER_RUN = 10_000


def prior_count(history: HistoryWindow, offset: int = 0) -> Column:
    """Return the number of prior rows, plus ``offset``."""
    return history.count() + offset


def prior_rate(history: HistoryWindow, flag: Column, offset: int = 0) -> Column:
    """Return the sum of ``flag`` over prior rows divided by ``prior_count``, or 0 if that count is 0."""
    return safe_divide(history.sum(flag), prior_count(history, offset))


def prior_class_counts(
    history: HistoryWindow, col: str, classes: Sequence[str]
) -> list[Column]:
    """Return the number of prior rows in each class."""
    return [history.sum(equals_flag(F.col(col), value)) for value in classes]


def prior_class_shares(counts: Sequence[Column]) -> list[Column]:
    """Divide each of the ``prior_class_counts`` by their total. All shares are 0 if the total is 0."""
    total = reduce(operator.add, counts)
    return [safe_divide(count, total) for count in counts]


def prior_class_ratio(count: Column, other_count: Column, smoothing: int = 1) -> Column:
    """Return the ratio of two class counts. ``smoothing`` avoids division by zero when ``other_count`` is 0."""
    return count / (other_count + smoothing)


def prior_value_share(history: HistoryWindow, col: str) -> tuple[Column, Column]:
    """Return the count and share of prior rows with the current row's value. Both are 0 for an entity's first row."""
    match_count = history.count_equal(F.col(col))
    return match_count, safe_divide(match_count, history.count())


def previous_values(
    history: HistoryWindow, cols: Sequence[str], default: str = "Unknown"
) -> list[Column]:
    """Return each column's value from the previous row, or ``default`` if there is none."""
    return [F.coalesce(history.previous(F.col(col)), F.lit(default)) for col in cols]


def prior_value_frequency(
    df: DataFrame,
    col: str,
    order_by: ColumnNames,
    count_col: str,
    frequency_col: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Add the raw and decayed count of prior rows, across the whole table, that have the current row's value."""
    history = HistoryWindow(df, col, order_by, slices)
    return history.attach(
        {count_col: history.count(), frequency_col: inverse_decay(history.count())}
    )


def prior_frequency_distribution(
    df: DataFrame, col: str, frequency_col: str
) -> DataFrame:
    """Return only the decayed frequencies that ``prior_value_frequency`` would add, one per input row.

    The ``n`` rows sharing a value have prior counts 0 to ``n - 1`` in any order, so no input row is shuffled or sorted.
    """
    sizes_df = materialize(
        df.groupBy(F.col(col).alias("value")).count().select("count"), "value-sizes"
    )
    chunk_start = F.col("first")
    max_count = F.col("count") - 1
    chunks_df = sizes_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_count, F.lit(COUNTS_PER_RUN)))
    )
    num_prior = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + COUNTS_PER_RUN - 1, max_count))
    ).alias("earlier")
    counts_df = chunks_df.repartition(get_parallelism(df.sparkSession)).select(
        num_prior
    )
    return counts_df.select(inverse_decay(F.col("earlier")).alias(frequency_col))
