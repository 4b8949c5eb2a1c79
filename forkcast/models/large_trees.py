"""Distributed training of a single classification tree on all rows of a large dataset.

Building a histogram per node and partition costs partitions times nodes, and both grow with the row count. So only
the few nodes that are too large for one task are split that way. The examples, at one byte per feature, are then
shuffled once by the node they reach, and each group grows its own subtree locally.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forkcast.models.branches import (
    COUNTS,
    NODE_COLUMNS,
    NUMBER,
    BranchRules,
    equal_frequency_cuts,
    sort_nodes,
    make_leaf_nodes,
    filter_by_nodes,
)
from forkcast.models.ensembles import as_matrix, to_bins
from forkcast.models.examples import Examples
from forkcast.models.growing import Tree
from forkcast.models.scoring import FEATURES_COL
from forkcast.scratch import write_and_read_back
from forkcast.session import get_parallelism, register_pickle_by_value

BRANCH_ROWS = 500_000
CUT_SAMPLE_ROWS = 10_000
# The Parquet reader loads a few thousand blocks per batch, so each block must be small.
BLOCK_ROWS = 256
BLOCKS_PER_BATCH = 256


def build_binned_blocks(
    examples: Examples, max_bins: int
) -> tuple[list[np.ndarray], DataFrame]:
    """Return each feature's bin edges and all examples, binned and persisted as binary blocks.

    The result is cached and shared by trees fitted to the same examples.
    """
    if not 2 <= max_bins <= 256:
        raise ValueError("A feature has 2 to 256 bins.")

    def write_blocks() -> tuple[list[np.ndarray], DataFrame]:
        edges = [
            equal_frequency_cuts(column, max_bins)
            for column in examples.sample(max(CUT_SAMPLE_ROWS, max_bins**2))[0].T
        ]

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["label"].to_numpy().astype(np.uint8)
                rows = np.vstack(
                    [to_bins(as_matrix(batch[FEATURES_COL], len(edges)), edges), labels]
                ).T
                blocks = np.split(rows, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))
                negative_counts, positive_counts = np.array(
                    [np.bincount(block[:, -1], minlength=2) for block in blocks]
                ).T
                yield pa.record_batch(
                    {
                        "block": [block.tobytes() for block in blocks],
                        "zeros": negative_counts,
                        "ones": positive_counts,
                    }
                )

        register_pickle_by_value()
        blocks_df = examples.rows.select("label", FEATURES_COL).mapInArrow(
            pack_blocks, "block binary, zeros bigint, ones bigint"
        )
        return edges, write_and_read_back(
            blocks_df, f"{examples.folder}/bins-{max_bins}"
        )

    return examples.prepared(("blocks", max_bins), write_blocks)


def _unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, rules: BranchRules
) -> np.ndarray:
    return (
        np.frombuffer(b"".join(blocks.to_pylist()), np.uint8)
        .reshape(-1, len(rules.widths) + 1)
        .T.copy()
    )


def _iter_unpacked_blocks(
    batches: Iterator[pa.RecordBatch], rules: BranchRules
) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), BLOCKS_PER_BATCH):
            yield _unpack_blocks(batch["block"].slice(start, BLOCKS_PER_BATCH), rules)


def _compute_histograms(
    blocks_df: DataFrame, rules: BranchRules, nodes: np.ndarray, wanted: np.ndarray
) -> list[np.ndarray]:
    """Compute histograms over all examples for the leaves selected by the ``wanted`` mask."""
    partial_tree = rules.tree(nodes)
    shape = (sum(rules.widths), wanted.sum(), 2)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(shape, np.int64)
        for binned in _iter_unpacked_blocks(batches, rules):
            local_counts += np.concatenate(
                list(
                    rules.histograms(
                        *filter_by_nodes(binned, partial_tree.leaves(binned), wanted),
                        shape[1],
                    )
                )
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(local_counts),
                "rows": local_counts[local_counts > 0],
            }
        )

    totals = (
        blocks_df.mapInArrow(count_partition, "cell bigint, rows bigint")
        .groupBy("cell")
        .sum("rows")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.put(*(column.to_numpy() for column in totals.columns))
    return np.split(counts, np.cumsum(rules.widths)[:-1])


def _grow_branches(
    blocks_df: DataFrame, rules: BranchRules, nodes: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Grow a subtree from each leaf selected by the ``wanted`` mask and return the subtrees' nodes."""
    partial_tree = rules.tree(nodes)
    node_numbers = nodes[wanted, NUMBER]

    def split_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for binned in _iter_unpacked_blocks(batches, rules):
            binned, node_ids = filter_by_nodes(
                binned, partial_tree.leaves(binned), wanted
            )
            order = np.argsort(node_ids)
            distinct_nodes, starts = np.unique(node_ids[order], return_index=True)
            node_blocks = [
                block.tobytes() for block in np.split(binned.T[order], starts)[1:]
            ]
            yield pa.record_batch(
                {
                    "number": node_numbers[distinct_nodes],
                    "block": pa.array(node_blocks, pa.binary()),
                }
            )

    def grow_subtree(group: pa.Table) -> pa.Table:
        subtree = rules.grow(
            _unpack_blocks(group["block"], rules), group["number"][0].as_py()
        )
        return pa.table(dict(zip(NODE_COLUMNS, subtree.T)))

    num_partitions = get_parallelism(blocks_df.sparkSession)
    partitioned_df = blocks_df.mapInArrow(
        split_by_node, "number bigint, block binary"
    ).repartition(num_partitions, "number")
    subtrees_df = partitioned_df.groupBy("number").applyInArrow(
        grow_subtree, ", ".join(f"{name} bigint" for name in NODE_COLUMNS)
    )
    return np.column_stack(
        [column.to_numpy() for column in subtrees_df.toArrow().columns]
    )


def grow_large_tree(blocks_df: DataFrame, rules: BranchRules) -> Tree:
    """Grow a tree on all blocks from ``build_binned_blocks``. The result does not depend on their partitioning."""
    register_pickle_by_value()
    nodes = make_leaf_nodes(
        np.array([1]), np.array([blocks_df.groupBy().sum("zeros", "ones").first()])
    )
    blocks_df = blocks_df.select("block")
    for depth in range(rules.max_depth):
        is_large = nodes[:, COUNTS].sum(axis=1) > BRANCH_ROWS
        is_candidate = (
            is_large & rules.may_split(nodes) & (nodes[:, NUMBER] >> depth == 1)
        )
        if not is_candidate.any():
            break
        updated_nodes, children = rules.split(
            nodes[is_candidate],
            _compute_histograms(blocks_df, rules, nodes, is_candidate),
        )
        nodes = sort_nodes(
            np.concatenate([nodes[~is_candidate], updated_nodes, children])
        )
    is_subtree_root = rules.may_split(nodes) & (
        nodes[:, COUNTS].sum(axis=1) <= BRANCH_ROWS
    )
    return rules.tree(
        rules.prune(
            np.concatenate(
                [
                    nodes[~is_subtree_root],
                    _grow_branches(blocks_df, rules, nodes, is_subtree_root),
                ]
            )
        )
    )
