"""Deterministically shuffle a table into shards with equal row counts."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.frames import (
    ROW_COL,
    make_arrow_udf,
    checkpoint_and_cleanup,
    unwrap,
    wrap,
)
from forkcast.operators.columns import ColumnNames, as_list
from forkcast.operators.running import number_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)`` that needs no lookup table (Black and Rogaway, 2002).

    The Feistel network permutes a domain rounded up to the next power of four. Cycle walking reapplies it to
    out-of-range values until they fall below ``size``, which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Invert ``forward``, returning the indices that map to ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * self.layers), "<u8"
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only 0 to {self.size - 1} can be permuted.")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = self._network(values[pending_indices], round_keys)
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64_mix(right + key) & mask)
        return (right << half_bits) | left


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def assign_shards(
    df: DataFrame, order_by: ColumnNames, num_shards: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's contiguous zero-based index within its shard.

    Rows are numbered by ``order_by``, and each row number is permuted to the position ``slot * num_shards + shard``.
    Shard sizes therefore differ by at most one row, and the result depends only on the rows and the seed, not on
    file layout or partitioning. Nulls sort first, and ties are broken by a hash of the full row. Duplicate rows
    get distinct slots. Empty input yields empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_keys = {f"key_{i}": F.col(name) for i, name in enumerate(as_list(order_by))}
    # ``serial`` only distinguishes duplicate rows. Checkpointing keeps it stable across later reads.
    tiebreakers = {
        "content": F.xxhash64(F.to_json(ROW_COL, {"timeZone": "UTC"})),
        "serial": F.monotonically_increasing_id(),
    }
    keyed_df = checkpoint_and_cleanup(
        wrap(df, **sort_keys).withColumns(tiebreakers), "rows-to-shard"
    )
    permutation = FeistelPermutation(keyed_df.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    numbered_df = number_rows(keyed_df, [*sort_keys, *tiebreakers], "number")
    permuted_df = numbered_df.withColumn(
        "position", make_arrow_udf(permute, "long")("number")
    )
    return unwrap(
        permuted_df,
        shard=(F.col("position") % num_shards).cast("int"),
        slot=F.expr(f"position div {num_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory per shard. Reading a shard's files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
