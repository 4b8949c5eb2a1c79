"""NumPy routines for nearest-neighbour search: k-d tree partitioning into boxes, and local search within a box."""

from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 192
QUERY_BATCH_SIZE = 20_000
_ROUNDING, _TIE_BREAKER = 1e-12, 1e-120


def with_tie_breaker(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Append an id-based coordinate that lets duplicate vectors be split but is too small to affect distances."""
    return np.column_stack([vectors, ids * _TIE_BREAKER])


class KdTree:
    """Partitions the whole space into boxes (leaves) that each hold at most ``leaf_size`` of the given points."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.width = points.shape[1]
        unbounded = np.full(self.width, np.inf)
        queue = [(np.arange(len(points)), -unbounded, unbounded)]
        nodes = []
        for node_id, (point_indices, low, high) in enumerate(queue):
            queue[node_id] = None
            split = (
                _find_median_split(points[point_indices])
                if len(point_indices) > leaf_size
                else None
            )
            if split is None:
                nodes.append((-1, 0.0, 0.0, 0.0, -1))
                continue
            axis, threshold = split
            nodes.append((axis, threshold, low[axis], high[axis], len(queue)))
            is_above = points[point_indices, axis] > threshold
            axis_mask = np.arange(len(low)) == axis
            queue.append(
                (point_indices[~is_above], low, np.where(axis_mask, threshold, high))
            )
            queue.append(
                (point_indices[is_above], np.where(axis_mask, threshold, low), high)
            )
        self._axis, self._threshold, self._low, self._high, self._first_child = map(
            np.array, zip(*nodes)
        )

    def axes(self) -> list[int]:
        """Return the axes used by at least one split."""
        return np.unique(self._axis[self._axis >= 0]).tolist()

    def reach(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with its own box and with every box within its squared search radius."""
        point_indices = np.arange(len(points))
        node_ids = np.zeros(len(points), int)
        sq_dists = np.zeros(len(points))
        pairs = [(point_indices[:0], node_ids[:0])]
        while point_indices.size:
            is_leaf = self._axis[node_ids] < 0
            pairs.append((point_indices[is_leaf], node_ids[is_leaf]))
            point_indices = point_indices[~is_leaf]
            node_ids = node_ids[~is_leaf]
            sq_dists = sq_dists[~is_leaf]
            coords = points[point_indices, self._axis[node_ids]]
            box_offsets = coords - np.clip(
                coords, self._low[node_ids], self._high[node_ids]
            )
            far_sq_dists = (
                sq_dists - box_offsets**2 + (coords - self._threshold[node_ids]) ** 2
            )
            crosses_split = (far_sq_dists <= sq_radii[point_indices]) & (
                sq_radii[point_indices] > 0
            )
            is_above = coords > self._threshold[node_ids]
            first_child = self._first_child[node_ids]
            point_indices = np.concatenate(
                [point_indices, point_indices[crosses_split]]
            )
            node_ids = np.concatenate(
                [first_child + is_above, (first_child + ~is_above)[crosses_split]]
            )
            sq_dists = np.concatenate([sq_dists, far_sq_dists[crosses_split]])
        return tuple(map(np.concatenate, zip(*pairs)))

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's box and its squared distance to the nearest boundary of that box."""
        boxes = np.zeros(len(points), int)
        boundary_sq_dists = np.full(len(points), np.inf)
        while (active := np.flatnonzero(self._axis[boxes] >= 0)).size:
            node_ids = boxes[active]
            split_offsets = (
                points[active, self._axis[node_ids]] - self._threshold[node_ids]
            )
            boundary_sq_dists[active] = np.minimum(
                boundary_sq_dists[active], split_offsets**2
            )
            boxes[active] = self._first_child[node_ids] + (split_offsets > 0)
        return boxes, boundary_sq_dists

    def box_of(self, points: np.ndarray) -> np.ndarray:
        return self.locate(points)[0]


def _find_median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and the threshold between distinct values that is nearest to its median."""
    axis = int(np.argmax((points - points[0]).var(axis=0)))
    values = np.sort(points[:, axis])
    candidates = np.flatnonzero(values[1:] > values[:-1])
    if not candidates.size:
        return None
    split_index = candidates[np.argmin(np.abs(2 * (candidates + 1) - len(values)))]
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]


def _group_by_box(
    indices: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(boxes, kind="stable")
    distinct_boxes, starts = np.unique(boxes[order], return_index=True)
    return zip(distinct_boxes, np.split(indices[order], starts[1:]))


def search(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    sq_radii: np.ndarray,
    k: int,
    slack: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and squared distances of each query's ``k`` nearest neighbours within its squared radius.

    ``points`` and ``queries`` must both include the tie-breaker coordinate. A query never matches its own id.
    Ties go to the smaller id, and unfilled slots have an infinite distance. Boxes that could improve a distance
    by no more than the relative tolerance ``slack`` are skipped.
    """
    tree = KdTree(points, LEAF_POINTS)
    points_by_box = dict(_group_by_box(np.arange(len(points)), tree.box_of(points)))
    neighbour_ids = np.zeros((len(queries), k), np.int64)
    sq_dists = np.full((len(queries), k), np.inf)
    sq_radii = sq_radii.copy()

    def search_box(point_indices: np.ndarray, query_indices: np.ndarray) -> None:
        # Prune most pairs with a fast matrix product, then compute exact distances only for the rest.
        shifted_points = points[point_indices] - points[point_indices[0]]
        shifted_queries = queries[query_indices] - points[point_indices[0]]
        sq_norms = [
            (vectors**2).sum(axis=1) for vectors in (shifted_points, shifted_queries)
        ]
        lower_bounds = (1 - _ROUNDING) * sq_norms[
            0
        ] - 2 * shifted_queries @ shifted_points.T
        in_range = np.flatnonzero(
            lower_bounds.min(axis=1) + (1 - _ROUNDING) * sq_norms[1]
            <= sq_radii[query_indices]
        )
        query_indices = query_indices[in_range]
        lower_bounds = (
            lower_bounds[in_range] + (1 - _ROUNDING) * sq_norms[1][in_range, None]
        )
        lower_bounds[query_ids[query_indices, None] == ids[point_indices]] = np.nan
        cutoffs = sq_radii[query_indices]
        if len(point_indices) > k and np.isinf(cutoffs).any():
            error_margin = (
                2 * _ROUNDING * (sq_norms[0].max() + sq_norms[1][in_range])
                + _TIE_BREAKER
            )
            cutoffs = np.fmin(
                cutoffs,
                np.partition(lower_bounds, k - 1, axis=1)[:, k - 1] + error_margin,
            )
        query_pos, point_pos = np.nonzero(lower_bounds <= cutoffs[:, None])
        diffs = (
            queries[query_indices[query_pos], :-1]
            - points[point_indices[point_pos], :-1]
        )
        pair_sq_dists = np.einsum("pd,pd->p", diffs, diffs)
        pair_sq_dists[pair_sq_dists > sq_radii[query_indices[query_pos]]] = np.inf

        all_query_pos = np.concatenate(
            [np.arange(len(query_indices)).repeat(k), query_pos]
        )
        all_sq_dists = np.append(sq_dists[query_indices], pair_sq_dists)
        all_ids = np.append(neighbour_ids[query_indices], ids[point_indices[point_pos]])
        order = np.lexsort((all_ids, all_sq_dists, all_query_pos))
        top_k = order[
            np.searchsorted(all_query_pos[order], np.arange(len(query_indices)))[
                :, None
            ]
            + np.arange(k)
        ]
        sq_dists[query_indices], neighbour_ids[query_indices] = (
            all_sq_dists[top_k],
            all_ids[top_k],
        )
        sq_radii[query_indices] = np.minimum(
            sq_radii[query_indices], sq_dists[query_indices, -1]
        )

    query_boxes = tree.box_of(queries)
    for batch in np.array_split(
        np.argsort(query_boxes, kind="stable"), len(queries) // QUERY_BATCH_SIZE + 1
    ):
        for box, query_indices in _group_by_box(batch, query_boxes[batch]):
            search_box(points_by_box[box], query_indices)
        batch_pos, boxes = tree.reach(
            queries[batch], sq_radii[batch] / (1 + slack) ** 2
        )
        is_other_box = boxes != query_boxes[batch[batch_pos]]
        for box, query_indices in _group_by_box(
            batch[batch_pos[is_other_box]], boxes[is_other_box]
        ):
            search_box(points_by_box[box], query_indices)
    return neighbour_ids, sq_dists
