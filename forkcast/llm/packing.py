"""Pack documents into as few training sequences as possible, splitting only oversized ones (Ding et al., 2024).

Each partition is packed with best-fit decreasing and is provably optimal if its sequence count equals a lower bound.
A partition above its bound keeps its full sequences. The rest are reshuffled into new partitions and repacked with
documents from other partitions. A new packing is accepted only if it is no worse than the previous one.
"""

import math
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm.bin_packing import best_fit_decreasing, lower_bound
from forkcast.llm.frames import (
    map_texts,
    broadcast_per_worker,
    checkpoint_and_cleanup,
    unwrap,
    wrap,
)
from forkcast.llm.texts import (
    WordCache,
    as_lists,
    as_numpy,
    sizes_to_bounds,
    from_bytes,
    list_bounds,
    parent_indices_and_positions,
    split_words,
)
from forkcast.operators.columns import ColumnNames, as_list
from forkcast.session import register_pickle_by_value

ID_BYTES = 4
_TOKENIZER_PROBE_TEXT = " It's two  Words,\tone\ncafé: 12.5 Mr. NO! why? so; "
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,:;!?"


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into chunks of up to ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``piece`` is the chunk index and ``ids`` holds
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only ``end_id``.
    Rows are processed independently, so duplicate rows yield duplicate chunks and null ids are passed through.
    """
    get_tokenizer = broadcast_per_worker(
        docs_df.sparkSession,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        _BatchTokenizer,
    )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        tokens = get_tokenizer()(texts)
        ids = np.insert(
            as_numpy(tokens.flatten()), list_bounds(tokens)[1:], end_id
        ).astype("<u4")
        text_offsets = list_bounds(tokens) + np.arange(len(texts) + 1)
        chunk_counts = -(-np.diff(text_offsets) // capacity)
        text_indices, chunk_indices = parent_indices_and_positions(chunk_counts)
        chunk_offsets = np.append(
            text_offsets[text_indices] + chunk_indices * capacity, len(ids)
        )
        return as_lists(
            from_bytes(ids.view(np.uint8), ID_BYTES * chunk_offsets, pa.binary()),
            sizes_to_bounds(chunk_counts),
        )

    chunked_df = docs_df.select(
        F.col(id_col).alias("doc_id"),
        map_texts(chunk_texts, text_col, "array<binary>").alias("pieces"),
    )
    return chunked_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


class _BatchTokenizer:
    """Tokenizer wrapper that caches token ids per word where possible.

    A tokenizer that ignores whitespace and case encodes a word identically in every context, so each distinct word
    only needs to be encoded once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_added_words = not all(
            token.content.strip(f"{_LATIN_LETTERS}{_TRAILING_PUNCTUATION} ")
            for token in added_tokens
        )
        self._by_words = not has_added_words and self._word_by_word(
            pa.array([_TOKENIZER_PROBE_TEXT])
        ).to_pylist() == self._encode([_TOKENIZER_PROBE_TEXT])

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_words:
            return self._word_by_word(texts)
        return pa.array(
            [self._encode([text.as_py()])[0] for text in texts], pa.list_(pa.int32())
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode the texts using the word cache.

        Alphabetic words are lowercased and split from a trailing punctuation mark, so variants share a cache entry.
        """
        words, word_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary
        stems = pc.ascii_lower(pc.ascii_rtrim(unique_words, _TRAILING_PUNCTUATION))
        suffixes = pc.utf8_ltrim(unique_words, _LATIN_LETTERS)
        can_normalize = pc.is_in(suffixes, pa.array(["", *_TRAILING_PUNCTUATION]))
        normalized = pc.if_else(
            can_normalize,
            pc.binary_join_element_wise(stems, suffixes, " "),
            unique_words,
        )
        ids = self._cache.encode(*split_words(normalized)).take(dict_encoded.indices)
        return as_lists(ids.values, as_numpy(ids.offsets)[word_offsets])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@dataclass(frozen=True)
class PackingResult:
    pieces: DataFrame
    """The input rows with each chunk's ``sequence_id`` and its ``offset`` within that sequence."""
    certificates: DataFrame
    """``(attempt, partition, sequences, lower_bound)``. A partition is optimal if ``sequences == lower_bound``."""


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int,
    key_cols: ColumnNames = ("doc_id", "piece"),
    partition_pieces: int = 20_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Pack chunks into sequences, contiguously from offset 0. A ``length`` outside 1 to ``capacity`` raises an error.

    The hash of ``key_cols`` assigns chunks to partitions of about ``partition_pieces`` rows and breaks ties, so the
    result does not depend on the input's partitioning or order. Repacking stops when all partitions are provably
    optimal, when a round saves no sequences, or after ``max_exchanges`` rounds. Duplicate rows are placed
    separately, and empty input yields empty output.
    """
    keyed_df = wrap(
        chunks_df,
        length=F.col("length").cast("long"),
        draw=F.xxhash64(*as_list(key_cols)),
    )
    indexed_df = checkpoint_and_cleanup(
        keyed_df.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    pending_df = indexed_df.select(
        "serial", "length", "draw", F.col("serial").alias("sequence_id")
    )
    num_pending = indexed_df.count()
    finalized_dfs = []
    certificate_dfs = []
    for attempt in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        packed_df = checkpoint_and_cleanup(
            _pack_partitions(pending_df, capacity, attempt, num_partitions), "packed"
        )
        certificate_dfs.append(
            packed_df.select(
                F.lit(attempt).alias("attempt"), "partition", "sequences", "lower_bound"
            )
        )
        needs_repack = (F.col("sequences") > F.col("lower_bound")) & (
            F.col("filled") < capacity
        )
        num_pending, max_saved = packed_df.agg(
            F.count_if(needs_repack), F.max("saved")
        ).first()
        if (
            not num_pending
            or not max_saved
            or num_partitions == 1
            or attempt == max_exchanges
        ):
            break
        finalized_dfs.append(packed_df.where(~needs_repack))
        pending_df = packed_df.where(needs_repack).select(*pending_df.columns)

    assignments_df = reduce(DataFrame.union, finalized_dfs, packed_df).select(
        "serial", "sequence_id", "offset"
    )
    # One assignment per chunk is too many to broadcast, and a shuffle hash join avoids sorting the token ids.
    joined_df = indexed_df.join(assignments_df.hint("shuffle_hash"), "serial")
    assigned_df = unwrap(
        joined_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )
    return PackingResult(
        assigned_df, reduce(DataFrame.union, certificate_dfs).distinct()
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    metadata_cols = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences_df.select(
        "sequence_id", concatenated_ids.alias("ids"), *metadata_cols
    )


def _pack_partitions(
    pending_df: DataFrame, capacity: int, attempt: int, num_partitions: int
) -> DataFrame:
    def pack(partition: pa.Table) -> pa.Table:
        return _pack_single_partition(partition, capacity, attempt)

    register_pickle_by_value()
    # When repacking, keep each sequence in one partition so that the previous packing remains a valid fallback.
    partition_id = F.pmod(
        F.xxhash64("sequence_id" if attempt else "draw"), F.lit(num_partitions)
    )
    output_cols = "serial length draw partition sequence_id offset filled sequences lower_bound saved".split()
    grouped = pending_df.withColumn("partition", partition_id).groupBy("partition")
    return grouped.applyInArrow(pack, ", ".join(f"{name} long" for name in output_cols))


def _pack_single_partition(
    partition: pa.Table, capacity: int, attempt: int
) -> pa.Table:
    partition = partition.sort_by(
        [("length", "descending"), ("draw", "ascending"), ("serial", "ascending")]
    )
    sizes = partition["length"].fill_null(0).to_numpy()
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"A piece must have 1 to {capacity} tokens.")
    previous_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(best_fit_decreasing(sizes, capacity), previous_bins, key=np.max)

    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(bins)
    offsets[order] = (
        sizes_to_bounds(sizes[order])[:-1] - sizes_to_bounds(bin_loads)[bins[order]]
    )
    base_sequence_id = (attempt << 56) + (partition["partition"][0].as_py() << 28)
    stats = {
        "sequences": len(bin_loads),
        "lower_bound": lower_bound(sizes, capacity),
        "saved": previous_bins.max() - bins.max(),
    }
    return pa.table(
        {
            **{
                name: partition[name]
                for name in ("serial", "length", "draw", "partition")
            },
            **{
                "sequence_id": base_sequence_id + bins,
                "offset": offsets,
                "filled": bin_loads[bins],
            },
            **{name: np.full(len(bins), value) for name, value in stats.items()},
        }
    )
