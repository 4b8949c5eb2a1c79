"""Exact k-nearest-neighbour search for every row, without a cross join.

1. Partition the feature space into cells with roughly equal row counts, using a bounded sample. The cells
   adapt to the data, so dense regions, and even large groups of identical rows, are spread over many cells.
2. Search each row's own cell. This gives an upper bound on the distance to its true neighbours.
3. Replicate each row only to the other cells within that bound. Most rows need at most one. Of the target
   cell's own rows, only those close enough to its boundary to be within a query's bound are shuffled.
4. Merge the local and cross-cell candidates of each replicated row.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.numbers import deterministic_uniform
from forkcast.operators.boxes import KdTree, search, with_tie_breaker
from forkcast.scratch import materialize
from forkcast.session import get_parallelism, register_pickle_by_value, get_setting

MAX_CELLS = 65_536
CELL_ROWS = 250_000
SAMPLES_PER_CELL = 24

_OWN_CELL_SCHEMA = (
    "id bigint, vector array<double>, "
    "neighbours array<bigint>, squares array<double>, limit double, nearby_cells array<bigint>"
)


def as_points(
    df: DataFrame, cols: Sequence[str], identity: str, *others: Column
) -> DataFrame:
    """Select each row's ``id``, its feature ``vector`` and any extra columns in ``others``."""
    vector = F.array(*(F.col(col).cast("double") for col in cols))
    return df.select(
        F.col(identity).cast("bigint").alias("id"), vector.alias("vector"), *others
    )


def unpack_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    return with_tie_breaker(vectors, ids), ids


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.ravel()
    )


def build_cell_tree(points: DataFrame, num_points: int) -> KdTree:
    spark = points.sparkSession
    target_rows = max(
        num_points / (2 * get_parallelism(spark)), get_setting(spark, "minSliceRows")
    )
    cell_rows = max(min(target_rows, CELL_ROWS), num_points / MAX_CELLS)
    sampled_df = points.where(
        deterministic_uniform(F.col("id"), 0, "cells") < SAMPLES_PER_CELL / cell_rows
    )
    sample = sampled_df.limit(2 * SAMPLES_PER_CELL * MAX_CELLS).toArrow().sort_by("id")
    return KdTree(
        unpack_points(sample)[0] if sample.num_rows else np.empty((0, 1)),
        SAMPLES_PER_CELL,
    )


def locate(points: DataFrame, cells: KdTree) -> DataFrame:
    """Add each point's ``cell`` and ``clearance``. Only the coordinates the tree splits on are sent to Python."""
    num_dims = cells.width - 1
    axes = [axis for axis in cells.axes() if axis < cells.width - 1]

    def locate_batch(ids: pa.Array, *coordinates: pa.Array) -> pa.Array:
        vectors = np.zeros((len(ids), num_dims))
        for axis, values in zip(axes, coordinates):
            vectors[:, axis] = values.to_numpy()
        locations = cells.locate(with_tie_breaker(vectors, ids.to_numpy()))
        return pa.StructArray.from_arrays(locations, ["cell", "clearance"])

    # Mark the UDF as nondeterministic, or Spark re-evaluates it for every filter on its result.
    locate_udf = F.arrow_udf(
        locate_batch, "cell bigint, clearance double"
    ).asNondeterministic()
    located_df = points.withColumn(
        "_found", locate_udf("id", *(F.col("vector")[axis] for axis in axes))
    )
    return located_df.select(*points.columns, "_found.*")


def cogroup_by_cell(
    queries: DataFrame, located_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(queries, candidates)`` to each queried ``cell``.

    The candidates are the cell's points whose ``clearance`` is within the largest ``limit`` of its queries.
    """
    # Salt cells with many queries and search each bucket separately. The broadcast has at most one row per cell.
    num_buckets = F.ceil(F.count("*") / CELL_ROWS).alias("parties")
    max_limit = F.max("limit").alias("reach")
    cell_stats = F.broadcast(queries.groupBy("cell").agg(num_buckets, max_limit))
    queries = queries.join(cell_stats, "cell").withColumn(
        "party", F.pmod(F.xxhash64(*queries.columns), "parties")
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    in_range_df = located_df.join(cell_stats, "cell").where(
        F.col("clearance") <= F.col("reach")
    )
    candidates = in_range_df.select("id", "vector", "cell", all_buckets.alias("party"))
    groups = (
        queries.drop("parties", "reach")
        .groupBy("cell", "party")
        .cogroup(candidates.groupBy("cell", "party"))
    )
    return groups.applyInArrow(func, schema)


def _search_own_cell(
    located_df: DataFrame, cells: KdTree, k: int, slack: float
) -> DataFrame:
    def search_cell(table: pa.Table) -> pa.Table:
        candidates = table.sort_by("id")
        own_cell = table["cell"][0].as_py()
        table = candidates.filter(candidates["asks"]).drop_columns(["asks", "cell"])
        vectors, ids = (
            array[candidates["asks"].to_numpy()] for array in unpack_points(candidates)
        )
        neighbours, sq_dists = search(
            *unpack_points(candidates),
            vectors,
            ids,
            np.full(len(ids), np.inf),
            k,
            slack,
        )
        limits = sq_dists[:, -1]
        row, cell = cells.reach(vectors, limits / (1 + slack) ** 2)
        remote_idx = np.flatnonzero(cell != own_cell)
        remote_idx = remote_idx[np.argsort(row[remote_idx])]
        result_cols = {
            "neighbours": _to_list_array(neighbours, np.full(len(ids), k)),
            "squares": _to_list_array(sq_dists, np.full(len(ids), k)),
            "limit": limits,
            "nearby_cells": _to_list_array(
                cell[remote_idx], np.bincount(row[remote_idx], minlength=len(ids))
            ),
        }
        return pa.table({**dict(zip(table.column_names, table.columns)), **result_cols})

    return (
        located_df.drop("clearance")
        .groupBy("cell")
        .applyInArrow(search_cell, _OWN_CELL_SCHEMA)
    )


def _search_nearby_cells(
    local_df: DataFrame, located_df: DataFrame, k: int, slack: float
) -> DataFrame:
    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = np.empty(0, np.int64)
        neighbours = np.empty((0, k), np.int64)
        sq_dists = np.empty((0, k))
        if queries.num_rows and candidates.num_rows:
            vectors, ids = unpack_points(queries)
            limits = queries["limit"].to_numpy()
            neighbours, sq_dists = search(
                *unpack_points(candidates.sort_by("id")), vectors, ids, limits, k, slack
            )
        row, rank = np.nonzero(np.isfinite(sq_dists))
        return pa.table(
            {
                "id": ids[row],
                "neighbour": neighbours[row, rank],
                "square": sq_dists[row, rank],
            }
        )

    queries = local_df.select(
        "id", "vector", "limit", F.explode("nearby_cells").alias("cell")
    )
    return cogroup_by_cell(
        queries, located_df, search_cell, "id bigint, neighbour bigint, square double"
    )


def nearest_neighbours(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 5,
    identity: str = "row_id",
    slack: float = 0.0,
    query_filter: Column | None = None,
) -> DataFrame:
    """Find each row's ``k`` nearest other rows by Euclidean distance over ``cols``, which must be finite and non-null.

    Returns ``identity``, a 1-based ``rank``, ``neighbour_<identity>`` and ``distance``. A positive ``slack``
    searches fewer cells; the distance at each rank is then at most ``1 + slack`` times the true distance. If
    ``query_filter`` is given, only matching rows are queried, but any row can be returned as a neighbour.
    """
    register_pickle_by_value()
    points = as_points(
        df,
        cols,
        identity,
        (F.lit(True) if query_filter is None else query_filter).alias("asks"),
    )
    cells = build_cell_tree(points, points.count())
    crosses_cells = F.size("nearby_cells") > 0
    local_df = _search_own_cell(locate(points, cells), cells, k, slack)
    local_df = materialize(
        local_df.withColumn("vector", F.when(crosses_cells, F.col("vector"))),
        "cell-neighbours",
    )

    neighbour_entries = F.posexplode(F.arrays_zip("neighbours", "squares")).alias(
        "place", "found"
    )

    def explode_neighbours(results_df: DataFrame) -> DataFrame:
        exploded_df = results_df.select("id", neighbour_entries).select(
            "id", F.col("place") + 1, "found.*"
        )
        return exploded_df.toDF("id", "rank", "neighbour", "square").where(
            F.col("square") < math.inf
        )

    nearby_df = _search_nearby_cells(local_df, locate(points, cells), k, slack)
    candidates = (
        explode_neighbours(local_df.where(crosses_cells))
        .drop("rank")
        .unionByName(nearby_df)
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("square", "neighbour"))
    merged_df = candidates.withColumn("rank", rank).where(F.col("rank") <= k)
    knn_df = explode_neighbours(local_df.where(~crosses_cells)).unionByName(merged_df)
    return knn_df.withColumn("square", F.sqrt("square")).toDF(
        identity, "rank", f"neighbour_{identity}", "distance"
    )
