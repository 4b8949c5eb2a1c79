"""Helpers for processing batches of text as flat arrays.

A list of lists is stored as flat values plus *bounds* (offsets): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def parent_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each value's parent list index and its position within that list."""
    bounds = sizes_to_bounds(sizes)
    parents = parent_indices(bounds)
    return parents, np.arange(bounds[-1]) - bounds[parents]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    return np.diff(sizes_to_bounds(values)[bounds])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return the bounds of each list within ``lists.flatten()``. Null lists are treated as empty."""
    return sizes_to_bounds(as_numpy(pc.list_value_length(lists).fill_null(0)))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and bounds of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and bounds. This is the inverse of ``byte_view``."""
    return pa.Array.from_buffers(
        data_type,
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (bounds.astype(np.int32), data))],
    )


def iter_batch_slices(bounds: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totalling at most ``max_values`` values. A longer list gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return iter_batch_slices(byte_view(texts)[1], max_bytes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with their bounds per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        sizes_to_bounds(as_numpy(non_empty))[list_bounds(parts)],
    )


class WordCache:
    """Tokenizes word by word and caches the first ``capacity`` distinct words, which tend to include the frequent ones."""

    WORDS_PER_CALL = 4096

    def __init__(
        self,
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
        capacity: int = 1 << 20,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, bounds: np.ndarray) -> pa.ListArray:
        """Return the token ids for each list of words."""
        encoded = words.dictionary_encode()
        cache_hits = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[as_numpy(cache_hits.drop_null())] = np.flatnonzero(
            as_numpy(cache_hits.is_valid())
        )
        new_words = encoded.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words.slice(start, self.WORDS_PER_CALL)
            for start in range(0, len(new_words), self.WORDS_PER_CALL)
        )
        new_ids = (
            pa.array(self._encode_words(batch.to_pylist()), self._ids.type)
            for batch in batches
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[: self._capacity],
            ids[: self._capacity],
        )
        ids_per_word = ids.take(slots[as_numpy(encoded.indices)])
        return as_lists(ids_per_word.values, as_numpy(ids_per_word.offsets)[bounds])
