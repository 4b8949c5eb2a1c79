"""SMOTE (Chawla et al., JAIR 16, 2002): synthesize rows by interpolating between a row and a near neighbour.

Every random choice is a hash of the synthetic row's index and the seed, so task retries and reruns produce
the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import deterministic_uniform
from forkcast.operators.interpolation import Interpolation
from forkcast.operators.running import number_rows
from forkcast.operators.splits import count_by_class
from forkcast.scratch import materialize
from forkcast.session import get_parallelism

DEFAULT_NEIGHBOURS = 5
DEFAULT_SEED = 512


def minority_rows(df: DataFrame) -> DataFrame:
    """Return the rows of the minority ``label``, or of label 0 if the classes are balanced."""
    class_counts = count_by_class(df)
    return df.where(F.col("label") == min(class_counts, key=class_counts.get))


def _synthesize(
    members: DataFrame,
    size: int,
    wanted: int,
    cols: Sequence[str],
    whole: Sequence[str],
    k: int,
    seed: int,
) -> DataFrame:
    """Generate ``wanted`` synthetic rows from the ``size`` rows of one class, whose ``row_id`` must be unique."""
    spark = members.sparkSession
    sample_id = F.col("id")
    draws_df = spark.range(0, wanted, 1, get_parallelism(spark)).select(
        F.floor(deterministic_uniform(sample_id, seed, "base") * size).alias("place"),
        (F.floor(deterministic_uniform(sample_id, seed, "neighbour") * k) + 1)
        .cast("int")
        .alias("rank"),
        deterministic_uniform(sample_id, seed, "gap").alias("gap"),
    )
    interpolation = Interpolation(members, size, cols, whole, k)
    samples_df = draws_df.join(
        number_rows(interpolation.addresses(), "id", "place"), "place"
    )
    return interpolation.points(samples_df, wanted).toDF(
        "base_row_id", "neighbour_row_id", "gap", *cols
    )


def _has_unique_ids(members: DataFrame, size: int) -> bool:
    return (
        dict(members.dtypes)["row_id"] == "bigint"
        and members.agg(F.count_distinct("row_id")).first()[0] == size
    )


def _synthesize_with_surrogate_ids(
    members: DataFrame, synthesize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Synthesize using surrogate keys when ``row_id`` is not a unique bigint, then restore the original IDs."""
    indexed_df = materialize(number_rows(members, "row_id", "_place"), "class-members")
    synthetic_df = synthesize(indexed_df.withColumn("row_id", F.col("_place")))
    for id_col in ("base_row_id", "neighbour_row_id"):
        id_lookup = indexed_df.select("_place", F.col("row_id").alias(id_col))
        synthetic_df = (
            synthetic_df.withColumnRenamed(id_col, "_place")
            .join(id_lookup, "_place")
            .drop("_place")
        )
    return materialize(synthetic_df, "synthetic")


def _oversample(
    df: DataFrame,
    class_counts: Mapping[int, int],
    targets: Mapping[int, int],
    cols: Sequence[str],
    whole: Sequence[str],
    k: int,
    seed: int,
) -> DataFrame:
    provenance_types = {
        "base_row_id": "bigint",
        "neighbour_row_id": "bigint",
        "gap": "double",
    }
    null_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in provenance_types.items()
    ]
    result_df = df.select("row_id", "label", *null_cols, *cols)
    for label, target in targets.items():
        size = class_counts[label]
        if target < size:
            raise ValueError(
                f"Label {label} has {size} rows, more than its target of {target}."
            )
        if target == size:
            continue
        if size <= k:
            raise ValueError(
                f"Label {label} has {size} rows, but {k} neighbours take at least {k + 1}."
            )
        members = df.where(F.col("label") == label).select("row_id", *cols)
        sampler = partial(
            _synthesize,
            size=size,
            wanted=target - size,
            cols=cols,
            whole=whole,
            k=k,
            seed=seed + label,
        )
        new_df = (
            sampler(members)
            if _has_unique_ids(members, size)
            else _synthesize_with_surrogate_ids(members, sampler)
        )
        result_df = result_df.unionByName(
            new_df.withColumn("label", F.lit(label)), allowMissingColumns=True
        )
    return result_df


def smote_to_targets(
    df: DataFrame,
    cols: Sequence[str],
    targets: Mapping[int, int],
    whole: Sequence[str] = (),
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample each ``label`` in ``targets`` to exactly its target row count, keeping all original rows.

    Synthetic rows have a null ``row_id`` and record their ``base_row_id``, ``neighbour_row_id`` and ``gap``.
    Their integer columns, listed in ``whole``, are truncated toward zero. The synthetic rows are materialized,
    so they are cheap to read again.
    """
    return _oversample(
        df, count_by_class(df, classes=list(targets)), targets, cols, whole, k, seed
    )


def smote(
    df: DataFrame,
    cols: Sequence[str],
    whole: Sequence[str] = (),
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class until labels 0 and 1 are balanced. See ``smote_to_targets``."""
    class_counts = count_by_class(df)
    return _oversample(
        df,
        class_counts,
        dict.fromkeys(class_counts, max(class_counts.values())),
        cols,
        whole,
        k,
        seed,
    )
