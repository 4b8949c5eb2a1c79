"""Training examples in the input format that learners expect."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import deterministic_uniform
from forkcast.models.ensembles import as_matrix, bin_edges, to_bins
from forkcast.models.scoring import FEATURES_COL, Model, assemble_features
from forkcast.scratch import materialize, scratch_path
from forkcast.session import Item, Result, map_concurrently, run_concurrently

# Tree learners shuffle statistics per partition and node, so more than a few small partitions only adds overhead.
FEW_PARTITIONS = 8
ROWS_PER_SMALL_PARTITION = 25_000
ROWS_PER_PARTITION = 250_000
# Larger datasets are scanned in place and fitted with algorithms that need no copy and few passes.
MAX_COPIED_ROWS = 500_000
# Default maximum number of examples used to fit a tree ensemble.
MAX_FIT_ROWS = 500_000
# A sample takes eight times as much memory before binning, so limit how many concurrent fits hold an unbinned one.
_unbinned_sample_semaphore = threading.Semaphore(2)


@dataclass(frozen=True)
class Examples:
    """A training dataset with ``example_id``, ``label`` and feature vector columns."""

    rows: DataFrame
    features: tuple[str, ...]
    partitions: int
    folder: str
    """Directory where learners store derived data. It has the same lifetime as the examples' scratch scope."""
    is_large: bool = False
    _prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _preparing: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, train_df: DataFrame, features: Sequence[str]) -> Examples:
        """Build examples from a training DataFrame.

        A small dataset is materialized into a few partitions. A large one is scanned in place, so it should be
        cheap to read.
        """
        row_count = train_df.count()
        if not row_count:
            raise ValueError("There are no rows to train on.")
        partitions = max(
            2,
            min(row_count // ROWS_PER_SMALL_PARTITION, FEW_PARTITIONS),
            math.ceil(row_count / ROWS_PER_PARTITION),
        )
        with_id_df = train_df.withColumn("example_id", F.xxhash64(*train_df.columns))
        folder = scratch_path(train_df.sparkSession, "derived")
        if row_count > MAX_COPIED_ROWS:
            df = assemble_features(with_id_df, features).select(
                "example_id", "label", FEATURES_COL
            )
            return cls(df, tuple(features), partitions, folder, is_large=True)
        df = _materialize_in_stable_order(
            VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL).transform(
                with_id_df
            ),
            partitions,
        )
        return cls(
            df.withColumn(FEATURES_COL, vector_to_array(F.col(FEATURES_COL))),
            tuple(features),
            partitions,
            folder,
        )

    def for_mllib(self) -> DataFrame:
        """Return the rows with MLlib feature vectors, deterministically partitioned and sorted."""
        df = self.rows.withColumn(FEATURES_COL, array_to_vector(F.col(FEATURES_COL)))
        return (
            _materialize_in_stable_order(df, self.partitions) if self.is_large else df
        )

    @property
    def fits_at_once(self) -> int:
        """Number of concurrent fits needed to saturate the cluster. Affects scheduling only, never the models."""
        return max(
            2,
            min(
                2
                * self.rows.sparkSession.sparkContext.defaultParallelism
                // self.partitions,
                8,
            ),
        )

    def map_fits(
        self, fit: Callable[[Item], Result], learners: Mapping[Item, Learner]
    ) -> list[Result]:
        """Call ``fit`` concurrently on each key of ``learners`` and return the results in key order.

        A learner that ``fits_in_one_task`` leaves the other cores idle, so it does not count towards ``fits_at_once``.
        """
        spark = self.rows.sparkSession
        single_task_keys = [
            key
            for key, learner in learners.items()
            if getattr(learner, "fits_in_one_task", False)
        ]
        distributed_keys = [key for key in learners if key not in single_task_keys]
        single_task_results, distributed_results = run_concurrently(
            spark,
            lambda: map_concurrently(spark, fit, single_task_keys),
            lambda: map_concurrently(spark, fit, distributed_keys, self.fits_at_once),
        )
        results = dict(
            zip(
                single_task_keys + distributed_keys,
                single_task_results + distributed_results,
            )
        )
        return [results[key] for key in learners]

    def prepared(self, key: Hashable, prepare: Callable[[], Result]) -> Result:
        """Return the result of ``prepare``, computed once per ``key`` and cached for all learners of these examples."""
        with self._preparing:
            if key not in self._prepared:
                self._prepared[key] = prepare()
            return self._prepared[key]

    def sample(self, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the feature values and labels of up to ``max_rows`` examples, taking those with the lowest hashes."""
        sample_key = uniform_per_example(0, "sample").alias("draw")
        df = self.rows.select("example_id", "label", FEATURES_COL, sample_key)
        if (row_count := df.count()) > max_rows:
            df = df.where(F.col("draw") < 1.1 * (max_rows + 1000) / row_count)
        table = df.toArrow()
        sample_indices = np.argsort(table["draw"].to_numpy())[:max_rows]
        table = table.take(
            sample_indices[np.argsort(table["example_id"].to_numpy()[sample_indices])]
        )
        return (
            as_matrix(table[FEATURES_COL], len(self.features)),
            table["label"].to_numpy(),
        )

    def binned_sample(
        self, max_rows: int, max_bins: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the bin edges, binned features and labels of ``sample``."""

        def collect_and_bin() -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            with _unbinned_sample_semaphore:
                values, labels = self.sample(max_rows)
                edges = bin_edges(values, max_bins)
                return edges, to_bins(values, edges), labels

        return self.prepared(("sample", max_rows, max_bins), collect_and_bin)

    def with_rows(self, df: DataFrame) -> Examples:
        return replace(self, rows=df, folder=f"{self.folder}/{uuid.uuid4().hex[:12]}")


def _materialize_in_stable_order(df: DataFrame, num_partitions: int) -> DataFrame:
    """Materialize the rows, partitioned and sorted by ``example_id``.

    MLlib samples by row position, so a seed is only reproducible with a deterministic order.
    """
    partitioned_df = df.select("example_id", "label", FEATURES_COL).repartition(
        num_partitions, "example_id"
    )
    return materialize(partitioned_df.sortWithinPartitions("example_id"), "examples")


def uniform_per_example(seed: int, purpose: str) -> Column:
    """Return a deterministic uniform value in [0, 1) for each example."""
    return deterministic_uniform(F.col("example_id"), seed, purpose)


class Learner(Protocol):
    def fit(self, examples: Examples) -> Model: ...
