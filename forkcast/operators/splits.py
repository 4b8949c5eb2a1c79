"""Train/test splitting. The assignment is stored in a ``split`` column, so both sets stay in one table."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.text import map_values
from forkcast.operators.columns import ColumnNames, as_list
from forkcast.operators.profiles import get_latest_records
from forkcast.operators.running import number_rows

TRAIN = "train"
TEST = "test"
LABELS = (0, 1)


def split_name(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TRAIN).drop("split")


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == TEST).drop("split")


def assign_split(
    df: DataFrame, holdout_df: DataFrame, id_col: str = "row_id"
) -> DataFrame:
    """Assign the rows in ``holdout_df`` to test and the rest to train.

    Rows are matched on the unique ``id_col``, so a duplicate of a held-out row stays in train.
    """
    flagged_df = df.join(
        holdout_df.select(id_col, F.lit(True).alias("_chosen")), id_col, "left"
    )
    return flagged_df.withColumn("split", split_name(F.col("_chosen"))).drop("_chosen")


def holdout_latest(
    df: DataFrame, keys: ColumnNames, order_by: ColumnNames, id_col: str = "row_id"
) -> DataFrame:
    """Hold out the latest row per key. A key with a single row appears only in test."""
    return assign_split(df, get_latest_records(df, keys, order_by), id_col)


def holdout_random(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, id_col: str = "row_id"
) -> DataFrame:
    """Hold out exactly a ``test_size`` fraction of the rows, rounded up, regardless of row order or partitioning."""
    num_test_rows = math.ceil(df.count() * Fraction(str(test_size)))
    hashed_df = df.withColumn("_lot", F.xxhash64(F.lit(seed), id_col))
    ranked_df = number_rows(hashed_df, ["_lot", id_col], "_place")
    return ranked_df.withColumn(
        "split", split_name(F.col("_place") < num_test_rows)
    ).drop("_lot", "_place")


def count_by_class(
    df: DataFrame, label_col: str = "label", classes: Sequence[int] = LABELS
) -> dict[int, int]:
    """Return the row count for each of ``classes``."""
    return dict(
        zip(
            classes,
            df.agg(
                *(F.count_if(F.col(label_col) == label) for label in classes)
            ).first(),
        )
    )


def add_class_weights(
    df: DataFrame, label_col: str = "label", classes: Sequence[int] = LABELS
) -> DataFrame:
    """Add a balanced class ``weight``: every class present has the same total weight, and the mean weight is 1."""
    counts = {
        label: count
        for label, count in count_by_class(df, label_col, classes).items()
        if count
    }
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    return df.withColumn("weight", map_values(F.col(label_col), weights).cast("double"))


def split_proportions(
    df: DataFrame, group_by: ColumnNames = (), label_col: str = "label"
) -> DataFrame:
    """Return ``num_rows``, the split's share of all rows and the balanced class ``weight`` per split and label."""
    counts = {
        (split, label): F.count_if(
            (F.col("split") == split) & (F.col(label_col) == label)
        )
        for split, label in product((TRAIN, TEST), LABELS)
    }

    def build_summary(split: str, label: int) -> Column:
        split_counts = [counts[split, class_label] for class_label in LABELS]
        return F.struct(
            F.lit(split).alias("split"),
            F.lit(label).alias(label_col),
            counts[split, label].alias("num_rows"),
            F.try_divide(sum(split_counts), sum(counts.values())).alias("split_share"),
            F.try_divide(
                sum(split_counts),
                counts[split, label] * sum(map(F.signum, split_counts)),
            ).alias("weight"),
        )

    summary_df = df.groupBy(*as_list(group_by)).agg(
        F.array(*starmap(build_summary, counts)).alias("lines")
    )
    return summary_df.select(*as_list(group_by), F.inline("lines")).where(
        F.col("num_rows") > 0
    )
