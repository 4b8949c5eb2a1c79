"""Linear interpolation between rows and their exact nearest neighbours, computed per k-d tree cell.

A step is a query for the point at fraction ``gap`` between row ``id`` and its neighbour of a given ``rank``. Steps are
narrow, so they are routed to the rows' cells and the feature values are shuffled only once. A step whose neighbour may
lie in another cell is also sent to that cell. Each cell then emits candidates, and the one at the requested rank is kept.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.boxes import KdTree, search
from forkcast.operators.neighbours import (
    CELL_ROWS,
    as_points,
    locate,
    cogroup_by_cell,
    build_cell_tree,
    unpack_points,
)
from forkcast.scratch import materialize
from forkcast.session import register_pickle_by_value

# Shared by three record types. A resolved point has a null ``step``. A candidate has a ``step`` and its squared distance
# in ``square``. A cross-cell query has a target ``cell``, its start coordinates, and its squared search radius in ``square``.
_FIELD_TYPES = {
    **dict.fromkeys(("id", "rank", "step", "neighbour", "cell"), "bigint"),
    **dict.fromkeys(("gap", "square"), "double"),
}


def _coordinate_columns(width: int) -> list[str]:
    return [f"x{axis}" for axis in range(width)]


def _to_arrow_table(vectors: np.ndarray, **fields: np.ndarray) -> pa.Table:
    columns = {}
    for name, dtype in _FIELD_TYPES.items():
        dtype = pa.int64() if dtype == "bigint" else pa.float64()
        columns[name] = (
            pa.array(fields[name], dtype)
            if name in fields
            else pa.nulls(len(vectors), dtype)
        )
    return pa.table(
        columns | dict(zip(_coordinate_columns(vectors.shape[1]), vectors.T))
    )


class _CellNeighbours:
    """Each step's ``k`` nearest neighbours in one cell, within its search radius. Start points are deduplicated first."""

    def __init__(
        self,
        steps: dict[str, np.ndarray],
        starts: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
    ):
        start_ids, first_idx, inverse = np.unique(
            steps["id"], return_index=True, return_inverse=True
        )
        limits = np.zeros(len(start_ids))
        np.maximum.at(limits, inverse, steps["limit"])
        self.neighbours, self.squares = (
            result[inverse]
            for result in search(points, ids, starts[first_idx], start_ids, limits, k)
        )
        self._steps = steps
        self._starts = starts
        self._points = points
        self._ids = ids

    def between(
        self,
        step_idx: np.ndarray,
        place: np.ndarray,
        whole: list[int],
        **fields: np.ndarray,
    ) -> pa.Table:
        """Interpolate each step in ``step_idx`` towards its neighbour at the zero-based rank ``place``."""
        neighbour = self.neighbours[step_idx, place]
        gap = self._steps["gap"][step_idx]
        start = self._starts[step_idx, :-1]
        vectors = start + gap[:, None] * (
            self._points[np.searchsorted(self._ids, neighbour), :-1] - start
        )
        # Adding zero normalizes -0.0 to 0.0.
        vectors[:, whole] = np.trunc(vectors[:, whole]) + 0.0
        return _to_arrow_table(
            vectors,
            id=self._steps["id"][step_idx],
            gap=gap,
            neighbour=neighbour,
            **fields,
        )

    def candidates(self, ranks: np.ndarray, whole: list[int]) -> pa.Table:
        """Return a candidate point towards each of a step's nearest neighbours, up to its rank in ``ranks``."""
        step_idx, rank_idx = np.nonzero(
            np.isfinite(self.squares)
            & (np.arange(self.squares.shape[1]) < ranks[:, None])
        )
        fields = {
            "rank": ranks[step_idx],
            "step": self._steps["step"][step_idx],
            "square": self.squares[step_idx, rank_idx],
        }
        return self.between(step_idx, rank_idx, whole, **fields)


def _search_own_cell(
    asked: pa.Table,
    residents: pa.Table,
    *,
    cells: KdTree,
    parties: int,
    k: int,
    whole: list[int],
    width: int,
) -> pa.Table:
    if not asked.num_rows:
        return _to_arrow_table(np.empty((0, width)))
    own_cell, salt = divmod(asked["group"][0].as_py(), parties)
    indices = np.arange(asked.num_rows)
    steps = {name: asked[name].to_numpy() for name in ("id", "rank", "gap")} | {
        "step": indices * parties + salt
    }
    points, ids = unpack_points(residents.sort_by("id"))
    starts = points[np.searchsorted(ids, steps["id"])]
    rank_idx = steps["rank"] - 1
    local_knn = _CellNeighbours(
        steps | {"limit": np.full(len(indices), np.inf)}, starts, points, ids, k
    )

    limits = local_knn.squares[indices, rank_idx]
    step_idx, cell = cells.reach(starts, limits)
    step_idx, cell = step_idx[cell != own_cell], cell[cell != own_cell]
    queries = _to_arrow_table(
        starts[step_idx, :-1],
        cell=cell,
        square=limits[step_idx],
        **{name: steps[name][step_idx] for name in steps},
    )
    is_cross_cell = np.isin(indices, step_idx)
    resolved = local_knn.between(
        indices[~is_cross_cell], rank_idx[~is_cross_cell], whole
    )
    return pa.concat_tables(
        [resolved, local_knn.candidates(steps["rank"] * is_cross_cell, whole), queries]
    )


def _search_nearby_cell(
    visitors: pa.Table, residents: pa.Table, *, k: int, whole: list[int], width: int
) -> pa.Table:
    if not (visitors.num_rows and residents.num_rows):
        return _to_arrow_table(np.empty((0, width)))
    steps = {
        name: visitors[name].to_numpy()
        for name in ("id", "rank", "gap", "step", "limit")
    }
    return _CellNeighbours(
        steps, unpack_points(visitors)[0], *unpack_points(residents.sort_by("id")), k
    ).candidates(steps["rank"], whole)


class Interpolation:
    """Nearest-neighbour interpolation over the ``size`` rows of ``df``, using Euclidean distance on ``cols``.

    ``cols`` must be finite and non-null, and ``row_id`` must be unique; ties go to the smaller ID. Step ranks must not
    exceed ``k``. The ``whole`` columns are integer-valued, so their interpolated values are truncated toward zero.
    ``df`` is scanned more than once, so it should be cheap to read.
    """

    def __init__(
        self,
        df: DataFrame,
        size: int,
        cols: Sequence[str],
        whole: Sequence[str],
        k: int,
    ):
        register_pickle_by_value()
        self._points = partial(as_points, df, cols, "row_id")
        self._size, self._cells = size, build_cell_tree(self._points(), size)
        self._axes = _coordinate_columns(len(cols))
        self._rules = {
            "k": k,
            "whole": [axis for axis, col in enumerate(cols) if col in whole],
            "width": len(cols),
        }

    def _located(self) -> DataFrame:
        return locate(self._points(), self._cells)

    def addresses(self) -> DataFrame:
        """Return each row's ``id`` and ``cell``. A step must carry the ``cell`` of its start row."""
        return self._located().select("id", "cell")

    def points(self, steps_df: DataFrame, num_steps: int) -> DataFrame:
        """Compute and materialize each step's ``id``, ``neighbour``, ``gap`` and interpolated coordinates.

        Steps should be evenly distributed across start rows.
        """
        fields = _FIELD_TYPES | dict.fromkeys(self._axes, "double")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
        # When steps far outnumber rows, salt each cell's steps into groups and replicate the cell's rows to each group.
        num_salts = math.ceil(num_steps / max(self._size, CELL_ROWS))
        base_group = F.col("cell") * num_salts
        salted_df = steps_df.select(
            "id",
            "rank",
            "gap",
            (base_group + F.pmod(F.xxhash64("id", "gap"), num_salts)).alias("group"),
        )
        groups = F.explode(F.sequence(base_group, base_group + num_salts - 1)).alias(
            "group"
        )
        cogrouped = salted_df.groupBy("group").cogroup(
            self._located().select("id", "vector", groups).groupBy("group")
        )
        search_local = partial(
            _search_own_cell, cells=self._cells, parties=num_salts, **self._rules
        )
        local_df = materialize(
            cogrouped.applyInArrow(search_local, schema), "cell-points"
        )

        is_resolved = F.col("step").isNull()
        is_query = F.col("cell").isNotNull()
        queries_df = local_df.where(is_query).select(
            "id",
            "rank",
            "gap",
            "step",
            "cell",
            F.col("square").alias("limit"),
            F.array(*self._axes).alias("vector"),
        )
        nearby_df = cogroup_by_cell(
            queries_df,
            self._located(),
            partial(_search_nearby_cell, **self._rules),
            schema,
        )
        distance_rank = F.row_number().over(
            Window.partitionBy("id", "step").orderBy("square", "neighbour")
        )
        ranked_df = (
            local_df.where(~is_resolved & ~is_query)
            .unionByName(nearby_df)
            .withColumn("place", distance_rank)
        )
        output_cols = ["id", "neighbour", "gap", *self._axes]
        cross_cell_df = materialize(
            ranked_df.where(F.col("place") == F.col("rank")).select(*output_cols),
            "border-points",
        )
        return (
            local_df.where(is_resolved).select(*output_cols).unionByName(cross_cell_df)
        )
