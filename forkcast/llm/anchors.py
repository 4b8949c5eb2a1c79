"""Minimizer-based text splitting, so that identical byte windows can be shuffled to the same partition.

A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings (Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor, and adjacent windows usually share one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forkcast.llm.texts import (
    iter_batch_slices,
    sizes_to_bounds,
    byte_view,
    changes,
    parent_indices_and_positions,
)

CHUNK_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ranges(NamedTuple):
    """Half-open offset ranges ``[start, end)``, each within the text at index ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def pick(self, indexer: np.ndarray | slice) -> "Ranges":
        return Ranges(self.row[indexer], self.start[indexer], self.end[indexer])


def complement_ranges(ranges: Ranges, sizes: np.ndarray) -> Ranges:
    """Return the sorted gaps in each text's ``range(size)`` not covered by ``ranges``, which must not be nested."""
    text_indices = np.arange(len(sizes))
    row = np.concatenate((ranges.row, text_indices))
    gap_starts = np.concatenate((ranges.end, np.zeros_like(text_indices)))
    gap_ends = np.concatenate((ranges.start, sizes))
    gaps = Ranges(
        np.sort(row),
        gap_starts[np.lexsort((gap_starts, row))],
        gap_ends[np.lexsort((gap_ends, row))],
    )
    return gaps.pick(gaps.start < gaps.end)


def extract_substrings(
    texts: pa.Array, ranges: Ranges, extra_bytes: int = 0
) -> pa.Array:
    """Return the bytes of each range, extended past its end by ``extra_bytes``."""
    data, bounds = byte_view(texts)
    view = memoryview(data)
    text_offsets = bounds[ranges.row]
    spans = zip(
        (text_offsets + ranges.start).tolist(),
        (text_offsets + ranges.end + extra_bytes).tolist(),
    )
    return pa.array([bytes(view[start:end]) for start, end in spans], pa.binary())


def iter_anchor_runs(
    texts: pa.Array, window_starts: Ranges, window_size: int, anchor_length: int
) -> Iterator[tuple[Ranges, np.ndarray]]:
    """Split ranges of window starts into runs that share one occurrence of an anchor of ``anchor_length`` bytes.

    Yields runs and their anchors in batches of bounded size. The windows in a run are all distinct, since the anchor
    is at a different offset in each. A text's runs are independent of the surrounding texts.
    """
    range_idx, chunk_number = parent_indices_and_positions(
        -((window_starts.start - window_starts.end) // CHUNK_BYTES)
    )
    chunk_starts = window_starts.start[range_idx] + chunk_number * CHUNK_BYTES
    chunks = Ranges(
        window_starts.row[range_idx],
        chunk_starts,
        np.minimum(chunk_starts + CHUNK_BYTES, window_starts.end[range_idx]),
    )
    for batch_slice in iter_batch_slices(
        sizes_to_bounds(chunks.end - chunks.start + window_size - 1), 2 * CHUNK_BYTES
    ):
        batch = chunks.pick(batch_slice)
        data, bounds = byte_view(extract_substrings(texts, batch, window_size - 1))
        hashes = _substring_hashes(data, anchor_length)
        minimizers = _sliding_minimum(
            (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64),
            window_size - anchor_length + 1,
        )
        is_run_start = changes(minimizers)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        chunk_idx = np.searchsorted(bounds, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(minimizers)),
            bounds[chunk_idx + 1] - window_size + 1,
        )
        shift = batch.start[chunk_idx] - bounds[chunk_idx]
        is_valid = run_starts < run_ends
        anchors = hashes[minimizers[run_starts[is_valid]] & _POSITION_MASK].view(
            np.int64
        )
        yield Ranges(batch.row[chunk_idx], run_starts + shift, run_ends + shift).pick(
            is_valid
        ), anchors


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    for step in _doubling_steps(length):
        prefix_hashes = hashes[:-step]
        hashes = (prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER + hashes[
            step:
        ]
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values
