"""Repeated substring detection by merging Burrows-Wheeler transforms (BWTs).

The merge refines an interleave of the shards' rows (Holt and McMillan, 2014). The iteration at which two adjacent
rows separate gives their longest common prefix (LCP) length (Egidi and Manzini, 2017). Suffixes from different
shards are never compared or sorted together.

Texts are UTF-8, which never contains byte 255, so each symbol is a byte plus one. Symbol 0 terminates a text and
never matches any symbol, including another 0, so matches cannot cross text boundaries.
"""

import math
from collections.abc import Sequence

import numpy as np

from forkcast.llm.texts import sizes_to_bounds, changes, parent_indices_and_positions

END_SYMBOL = 0
SHARD_SYMBOLS = 40_000
_LOW_32_BITS_MASK = (1 << 32) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of a shard's suffixes in sorted order. Each pass sorts only those still tied."""
    size = len(symbols)
    bits = (size + 256).bit_length()
    ranks_per_key = 64 // bits - 1
    if ranks_per_key < 2:
        raise ValueError("A shard must have fewer than two million symbols.")
    is_end = symbols == END_SYMBOL
    rank = np.where(
        is_end, np.cumsum(is_end), is_end.sum() + symbols.astype(np.int64)
    ).astype(np.uint64)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = np.zeros(len(tied), np.uint64)
        for step in range(ranks_per_key):
            keys = (
                keys | rank.take(suffixes + step * prefix_length, mode="clip")
            ) << bits
        keys = np.sort(keys | suffixes.view(np.uint64))
        suffix_array[tied] = suffixes = (keys & ((1 << bits) - 1)).view(np.int64)
        is_group_start = changes(keys >> bits)
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= ranks_per_key
    return suffix_array


class _Interleave:
    """Partition refinement state for the merged row order: a sequence of blocks whose rows are tied so far.

    When a block splits, one sub-block keeps its ID. The others get new IDs and record whether they precede it.
    """

    def __init__(self, rows: np.ndarray, is_block_start: np.ndarray, depth: int):
        self.common = np.where(is_block_start, 0, depth)
        self._block_of, self._start, self._size = np.zeros((3, len(rows)), np.int64)
        self._lies_before = np.zeros(len(rows), bool)
        starts, sizes = _run_starts_and_lengths(is_block_start)
        self._blocks = 0
        self._add_blocks(rows, starts, sizes, False)

    def _add_blocks(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        is_before: np.ndarray | bool,
    ) -> None:
        new_ids = slice(self._blocks, self._blocks + len(sizes))
        self._start[new_ids], self._size[new_ids], self._lies_before[new_ids] = (
            starts,
            sizes,
            is_before,
        )
        self._block_of[rows] = np.arange(new_ids.start, new_ids.stop).repeat(sizes)
        self._blocks = new_ids.stop

    def refine(
        self, rows: np.ndarray, successors: np.ndarray, prefix_length: int
    ) -> np.ndarray:
        """Split off the ``rows`` whose ``successors`` just moved to new blocks, and return those that move in turn.

        Both arrays are in merged order. A block's other rows, the *remainder*, stay together and are not visited.
        """
        block_ids = self._block_of.take(rows)
        successor_block_ids = self._block_of.take(successors)
        is_block_start = changes(block_ids)
        subblock_offsets, sizes = _run_starts_and_lengths(
            is_block_start | changes(successor_block_ids)
        )
        first_subblocks, subblock_counts = _run_starts_and_lengths(
            is_block_start.take(subblock_offsets)
        )
        parent_ids = block_ids[is_block_start]
        is_before = self._lies_before.take(successor_block_ids.take(subblock_offsets))

        remainder_start = self._start.take(parent_ids)
        remainder_size = self._size.take(parent_ids) - np.add.reduceat(
            sizes, first_subblocks
        )
        starts = (
            subblock_offsets
            + (remainder_start - subblock_offsets.take(first_subblocks)).repeat(
                subblock_counts
            )
            + remainder_size.repeat(subblock_counts) * ~is_before
        )
        remainder_start += np.add.reduceat(sizes * is_before, first_subblocks)
        # If a block has no remainder, its largest sub-block keeps the block ID instead.
        emptied = np.flatnonzero(remainder_size == 0)
        largest = (
            np.maximum.reduceat(
                sizes << 32 | np.arange(len(sizes)), first_subblocks
            ).take(emptied)
            & _LOW_32_BITS_MASK
        )
        remainder_start[emptied], remainder_size[emptied] = starts.take(
            largest
        ), sizes.take(largest)
        self._start[parent_ids], self._size[parent_ids] = (
            remainder_start,
            remainder_size,
        )
        boundaries = np.concatenate((starts, remainder_start))
        self.common[boundaries] = np.minimum(
            self.common.take(boundaries), prefix_length
        )

        relative_starts = starts - remainder_start.repeat(subblock_counts)
        moved = np.flatnonzero(relative_starts)
        rows = rows.compress((relative_starts != 0).repeat(sizes))
        self._add_blocks(
            rows, starts.take(moved), sizes.take(moved), relative_starts.take(moved) < 0
        )
        return rows

    def rows(self) -> np.ndarray:
        """Return the row at each merged position. Ties within a block are broken by row index."""
        positions = self._start.take(self._block_of)
        is_tied = self._size.take(self._block_of) > 1
        singletons = np.flatnonzero(~is_tied)
        tied = np.flatnonzero(is_tied)
        rows = np.full(len(positions), -1)
        rows[positions.take(singletons)] = singletons
        rows[rows < 0] = np.sort(positions.take(tied) << 32 | tied) & _LOW_32_BITS_MASK
        return rows


def _run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    bounds = np.concatenate((is_run_start.nonzero()[0], [len(is_run_start)]))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def merge_bwts(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order the rows of all ``transforms`` by the first ``depth`` symbols of their suffixes.

    Returns the interleave, as row indices into the concatenated transforms, and the LCP array: the length of the
    prefix each position shares with the previous one, capped at ``depth``.

    A block can only split if its successor block has just split, and it is enough to process all but one of those
    sub-blocks (Hopcroft, 1971). A long match therefore costs nothing until it ends, and then only for rows that diverge.
    """
    shard_offsets = sizes_to_bounds([len(transform) for transform in transforms])
    last_column = np.concatenate(transforms)
    fl_mapping = np.concatenate(
        [
            offset + np.argsort(bwt, kind="stable")
            for offset, bwt in zip(shard_offsets, transforms)
        ]
    )
    lf_mapping = np.empty_like(fl_mapping)
    first_column = last_column.take(fl_mapping)
    lf_mapping[fl_mapping] = np.arange(len(fl_mapping))

    rows = first_column.argsort(kind="stable")
    first_column = first_column.take(rows)
    interleave = _Interleave(
        rows, changes(first_column) | (first_column == END_SYMBOL), depth
    )
    for prefix_length in range(1, depth):
        symbols = last_column.take(rows)
        successors = rows.take(
            symbols.argsort(kind="stable")[np.count_nonzero(symbols == END_SYMBOL) :]
        )
        if not len(successors):
            break
        rows = interleave.refine(lf_mapping.take(successors), successors, prefix_length)
    return interleave.rows(), interleave.common


def find_repeated_starts(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the byte offsets whose substring of ``length`` bytes also occurs elsewhere in the texts.

    Texts are assigned to shards round-robin, so if similar texts are adjacent, no shard has long matches to sort.
    """
    sizes = np.diff(bounds) + 1
    starts = sizes_to_bounds(sizes)
    symbols = np.insert(data + 1, bounds[1:], END_SYMBOL)
    num_shards = min(len(sizes), max(2, math.ceil(len(symbols) / SHARD_SYMBOLS)))
    transforms, positions = [], []
    for shard in range(num_shards):
        text_idx, offset = parent_indices_and_positions(sizes[shard::num_shards])
        shard_positions = starts[shard::num_shards][text_idx] + offset
        suffix_array = build_suffix_array(symbols[shard_positions])
        transforms.append(symbols[shard_positions[suffix_array - 1]])
        positions.append(shard_positions[suffix_array])

    interleave, lcp = merge_bwts(transforms, length)
    in_lcp_interval = (lcp >= length) | np.append(lcp[1:] >= length, False)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[np.concatenate(positions)[interleave[in_lcp_interval]]] = True
    return is_repeated[symbols != END_SYMBOL]
