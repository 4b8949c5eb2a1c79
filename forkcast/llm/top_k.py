"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are split into blocks, and each pair of blocks, a *tile*, is scored by one matrix product.
Score matrices are never shuffled. Each pass builds a histogram per query and tile, the histograms are summed, and
the bin containing the k-th score determines its next ``BIN_BITS`` bits. Once that threshold is known, a final pass
emits the candidates that meet it.

Query blocks run sequentially, so a pass shuffles about twice the candidate data regardless of the number of queries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.frames import freeing_shuffles, checkpoint_and_cleanup
from forkcast.llm.texts import as_numpy, list_bounds, parent_indices_and_positions
from forkcast.scratch import scratch_path, scratch_scope
from forkcast.session import get_parallelism, register_pickle_by_value

BIN_BITS = 9
BLOCK_COMPONENTS = 1 << 21
MIN_ROWS_PER_TASK = 4096
SCORE_BATCH_SIZE = 1 << 20
_EXCLUDED = -1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where the component is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` highest inner products, or all if fewer exist.

    Ids and components are integers. A query never matches its own id, and ties are broken by the smaller id. Rows
    with a null id, vector or component are ignored, and short vectors are zero-padded. Duplicate rows are treated as
    separate queries or candidates. If either input is empty, so is the result. Raises ``ValueError`` if the vectors
    are so large that a score might not fit in 63 bits. ``block_rows`` does not affect the result; by default a block
    holds about ``BLOCK_COMPONENTS`` values.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    path = scratch_path(spark, "top-k")
    with scratch_scope(spark), freeing_shuffles(spark):
        query_vectors, candidate_vectors = (
            _Vectors.of(df, id_col, vector_col) for df in (queries, candidates)
        )
        scorer = _Scorer(
            max(query_vectors.width, candidate_vectors.width),
            math.ceil(1.001 * query_vectors.max_norm * candidate_vectors.max_norm),
        )
        if scorer.bound >= 1 << 62:
            raise ValueError("Scores of these vectors may not fit in a long.")
        block_rows = block_rows or max(1, BLOCK_COMPONENTS // max(scorer.width, 32))
        num_query_blocks = max(1, math.ceil(query_vectors.size / block_rows))
        tiles = max(
            1,
            math.ceil(candidate_vectors.size / block_rows),
            min(get_parallelism(spark), candidate_vectors.size // MIN_ROWS_PER_TASK),
        )
        for block_idx in range(num_query_blocks):
            with scratch_scope(spark):
                results = _search_block(
                    query_vectors.rows.where(_block(num_query_blocks) == block_idx),
                    candidate_vectors.rows,
                    tiles,
                    scorer,
                    k,
                )
                results.write.parquet(path, mode="append")
    return spark.read.schema(results.schema).parquet(path)


@dataclass(frozen=True)
class _Vectors:
    rows: DataFrame
    size: int
    width: int
    max_norm: float

    @classmethod
    def of(cls, df: DataFrame, id_col: str, vector_col: str) -> "_Vectors":
        vectors = df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<long>").alias("vector"),
        )
        valid_vectors = vectors.where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        rows = checkpoint_and_cleanup(
            valid_vectors.withColumns(
                {"serial": F.monotonically_increasing_id(), "norm": norm}
            ),
            "vectors",
        )
        size, width, max_norm = rows.agg(
            F.count("*"), F.max(F.size("vector")), F.max("norm")
        ).first()
        return cls(rows.drop("norm"), size, width or 0, max_norm or 0.0)


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("serial"), F.lit(num_blocks)).cast("int")


_TileKernel = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, ...]]]


def _search_block(
    queries: DataFrame, candidates: DataFrame, tiles: int, scorer: "_Scorer", k: int
) -> DataFrame:
    def map_tiles(kernel: _TileKernel, *output_cols: str) -> DataFrame:
        def run_kernel(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            batches = [
                [np.zeros(0, np.int64)] * len(output_cols),
                *kernel(query_block, candidate_block),
            ]
            return pa.table(
                [np.concatenate(column) for column in zip(*batches)], output_cols
            )

        # The query block is small but is replicated to every tile, so repartition to spread the explode across tasks.
        tile_queries = queries.join(state, "serial").repartition(
            min(tiles, get_parallelism(queries.sparkSession)), "serial"
        )
        tile_queries = tile_queries.withColumn(
            "tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
        )
        cogrouped = tile_queries.groupBy("tile").cogroup(
            candidates.withColumn("tile", _block(tiles)).groupBy("tile")
        )
        return cogrouped.applyInArrow(
            run_kernel, ", ".join(f"{name} long" for name in output_cols)
        )

    register_pickle_by_value()
    # ``prefix`` holds the known leading bits of the k-th score, and ``wanted`` is its rank among scores with that prefix.
    state = queries.select(
        "serial",
        F.lit(0).cast("long").alias("prefix"),
        F.lit(k).cast("long").alias("wanted"),
    )
    for unknown_bits in range((2 * scorer.bound).bit_length(), 0, -BIN_BITS):
        histograms = map_tiles(
            scorer.histograms(unknown_bits), "serial", "prefix", "wanted", "n"
        )
        state = checkpoint_and_cleanup(_narrow_score_range(histograms), "thresholds")

    matches = map_tiles(scorer.winners, "serial", "query_id", "vec_id", "score")
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _narrow_score_range(histograms: DataFrame) -> DataFrame:
    """Sum the per-tile histograms and narrow each query to the lowest bin that contains one of its top-k scores."""
    higher_bins = (
        Window.partitionBy("serial")
        .orderBy(F.desc("prefix"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bin_counts = histograms.groupBy("serial", "prefix", "wanted").agg(
        F.sum("n").alias("n")
    )
    bins = bin_counts.withColumn(
        "wanted", F.col("wanted") - F.coalesce(F.sum("n").over(higher_bins), F.lit(0))
    )
    lowest_bin_aggs = F.min("prefix").alias("prefix"), F.min("wanted").alias("wanted")
    return bins.where(F.col("wanted") > 0).groupBy("serial").agg(*lowest_bin_aggs)


@dataclass(frozen=True)
class _Scorer:
    """Per-tile scoring kernels. Scores are offset by ``bound``, a limit on their magnitude, to make them non-negative."""

    width: int
    bound: int

    def histograms(self, unknown_bits: int) -> _TileKernel:
        bin_bits = min(BIN_BITS, unknown_bits)

        def count_bins(
            queries: pa.Table, candidates: pa.Table
        ) -> Iterator[tuple[np.ndarray, ...]]:
            for batch, scores in self._scores(queries, candidates):
                matches_prefix = (scores >> unknown_bits) == batch["prefix"][:, None]
                bins = (scores[matches_prefix] >> (unknown_bits - bin_bits)) & (
                    (1 << bin_bits) - 1
                )
                flat_bins = (
                    np.repeat(
                        np.arange(len(scores)) << bin_bits, matches_prefix.sum(axis=1)
                    )
                    + bins
                )
                counts = np.bincount(
                    flat_bins, minlength=len(scores) << bin_bits
                ).reshape(len(scores), -1)
                # Prune bins with at least ``wanted`` higher scores in this tile alone; they cannot hold the k-th score.
                higher_counts = counts.sum(axis=1, keepdims=True) - counts.cumsum(
                    axis=1
                )
                row, bin_idx = np.nonzero(
                    (counts > 0) & (higher_counts < batch["wanted"][:, None])
                )
                yield batch["serial"][row], (
                    batch["prefix"][row] << bin_bits
                ) + bin_idx, batch["wanted"][row], counts[row, bin_idx]

        return count_bins

    def winners(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the candidates above the k-th score, plus up to ``wanted`` ties, preferring smaller ids."""
        candidates = candidates.sort_by("id")
        ids = candidates["id"].to_numpy()
        for batch, scores in self._scores(queries, candidates):
            is_tied = scores == batch["prefix"][:, None]
            selected_ties = is_tied & (
                is_tied.cumsum(axis=1) <= batch["wanted"][:, None]
            )
            row, column = np.nonzero(
                (scores > batch["prefix"][:, None]) | selected_ties
            )
            yield batch["serial"][row], batch["id"][row], ids[column], scores[
                row, column
            ] - self.bound

    def _scores(
        self, queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
        candidate_matrix = self._matrix(candidates)
        ids = candidates["id"].to_numpy()
        batch_size = max(1, SCORE_BATCH_SIZE // max(len(ids), 1 << BIN_BITS))
        for start in range(0, len(queries), batch_size):
            query_slice = queries.slice(start, batch_size)
            batch = {
                name: query_slice[name].to_numpy()
                for name in ("serial", "id", "prefix", "wanted")
            }
            scores = (self._matrix(query_slice) @ candidate_matrix.T).astype(
                np.int64
            ) + self.bound
            scores[batch["id"][:, None] == ids] = _EXCLUDED
            yield batch, scores

    def _matrix(self, rows: pa.Table) -> np.ndarray:
        vectors = rows["vector"].combine_chunks()
        # Matrix multiplication is much faster on doubles than on integers, and is exact up to 2^53.
        matrix = np.zeros(
            (len(rows), self.width), np.float64 if self.bound < 1 << 53 else np.int64
        )
        matrix[parent_indices_and_positions(np.diff(list_bounds(vectors)))] = as_numpy(
            vectors.flatten()
        )
        return matrix
