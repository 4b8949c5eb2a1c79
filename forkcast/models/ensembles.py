"""Tree ensembles that are trained in Spark tasks on a bounded sample of labelled rows and can score any number of rows.

A deep ensemble grows with its training set and must be broadcast in full to every executor that scores with it.
Bounding the sample therefore also bounds the model size, since a tree has fewer leaves than the sample has rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from types import MethodType, SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forkcast.models.growing import TREE_DTYPES, Tree
from forkcast.session import register_pickle_by_value

TREE_TABLE_SCHEMA = ", ".join(
    ["number long", *(f"{field} binary" for field in Tree._fields)]
)
# Short tasks balance the load across the cores that concurrent fits leave idle.
TASKS_PER_CORE = 2


def bin_edges(values: np.ndarray, max_bins: int) -> list[np.ndarray]:
    """Return each column's bin edges, placed between distinct values to give up to ``max_bins`` similar-sized bins."""
    if not 2 <= max_bins <= 256:
        raise ValueError("A feature has 2 to 256 bins.")
    edges = []
    for column in values.T:
        distinct, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(distinct) - 1)
        if len(distinct) > max_bins:
            quantile_idx = np.searchsorted(
                np.cumsum(counts), np.arange(1, max_bins) * len(column) / max_bins
            )
            lower_idx = np.unique(np.minimum(quantile_idx, lower_idx[-1]))
        edges.append(distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2)
    return edges


def to_bins(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ],
        np.uint8,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, num_features)


def trees_to_table(indexed_trees: Iterable[tuple[int, Tree]]) -> pa.Table:
    rows = [
        {
            "number": i,
            **{name: array.tobytes() for name, array in tree._asdict().items()},
        }
        for i, tree in indexed_trees
    ]
    return pa.Table.from_pylist(rows)


def trees_from_table(table: pa.Table) -> tuple[Tree, ...]:
    rows = table.sort_by("number").select(Tree._fields).to_pylist()
    # Infer the value dtype: ensembles store float32, while a standalone tree stores float64.
    row_dtypes = (
        TREE_DTYPES._replace(value=f"f{len(row['value']) // len(row['last_bin'])}")
        for row in rows
    )
    return tuple(
        Tree(*map(np.frombuffer, row.values(), dtypes))
        for row, dtypes in zip(rows, row_dtypes)
    )


def grow_trees_distributed(
    spark: SparkSession,
    bins: np.ndarray,
    labels: np.ndarray,
    method: MethodType,
    jobs: int,
) -> tuple[Tree, ...]:
    """Broadcast the sample, run a learner's ``method(bins, labels, job_id)`` across the cluster, and return the trees.

    Only the learner's settings are serialized with the method, since the rest of its class needs the Spark session.
    """
    grow = partial(method.__func__, SimpleNamespace(**vars(method.__self__)))
    register_pickle_by_value()
    broadcast_sample = spark.sparkContext.broadcast((bins, labels))

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for job_id in [
            job_id for batch in batches for job_id in batch["id"].to_pylist()
        ]:
            yield from trees_to_table(
                enumerate(grow(*broadcast_sample.value, job_id), start=job_id << 32)
            ).to_batches()

    num_tasks = min(jobs, TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        return trees_from_table(
            spark.range(0, jobs, 1, num_tasks)
            .mapInArrow(grow_partition, TREE_TABLE_SCHEMA)
            .toArrow()
        )
    finally:
        broadcast_sample.unpersist()


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Additive tree ensemble. Tree outputs sum to the probability of label 1, or add to ``base_log_odds`` if set."""

    edges: list[np.ndarray]
    trees: tuple[Tree, ...]
    base_log_odds: float | None = None

    @cached_property
    def _shipped(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            [tuple(tree) for tree in self.trees]
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a column of feature arrays."""
        edges = self.edges
        broadcast_trees = self._shipped
        base_log_odds = self.base_log_odds
        routing_cache = []

        def score(vectors: pa.Array) -> pa.Array:
            # Each task builds the routing tables on its first batch and reuses them for later batches.
            if not routing_cache:
                routing_cache.extend(
                    (tree.routes(), tree.value)
                    for tree in map(Tree._make, broadcast_trees.value)
                )
            flat_bins = to_bins(as_matrix(vectors, len(edges)), edges).T.ravel()
            row_offsets = np.arange(0, len(flat_bins), len(edges))
            raw_scores = np.zeros(len(vectors))
            for routes, values in routing_cache:
                raw_scores += values.take(routes.leaves(flat_bins, row_offsets))
            return pa.array(
                np.clip(raw_scores, 0, 1)
                if base_log_odds is None
                else logistic(base_log_odds + raw_scores)
            )

        register_pickle_by_value()
        return F.arrow_udf(score, "double")(features)

    def importances(self) -> np.ndarray:
        """Return feature importances as each feature's fraction of the total split gain."""
        gains = sum(tree.gains for tree in self.trees)
        return gains / (gains.sum() or 1.0)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
