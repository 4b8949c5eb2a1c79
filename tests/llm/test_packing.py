import random
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from forkcast.llm import jobs
from forkcast.llm.bin_packing import best_fit_decreasing, lower_bound
from forkcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

PIECE_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(sizes, capacity):
    def count_next_fit_bins(ordered_sizes):
        num_bins, remaining = 0, 0
        for size in ordered_sizes:
            num_bins, remaining = (
                (num_bins, remaining - size)
                if size <= remaining
                else (num_bins + 1, capacity - size)
            )
        return num_bins

    return min(map(count_next_fit_bins, permutations(sizes)))


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return len(sequences)


def expected_pieces(texts, file, capacity):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(file))
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, min(capacity, len(ids) - start), ids[
                start : start + capacity
            ].tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    bin_loads = np.bincount(best_fit_decreasing(np.array(sizes), 20), sizes)
    assert bin_loads.max() <= 20
    assert (
        sum(sizes) / 20
        <= lower_bound(sizes, 20)
        <= optimal_bin_count(sizes, 20)
        <= len(bin_loads)
    )


def test_lower_bound_is_tighter_than_volume_bound_and_best_fit_picks_fullest_bin():
    assert [
        lower_bound(sizes, 100) for sizes in ([34] * 10, [51] * 10, [98] * 10 + [3])
    ] == [5, 10, 11]
    assert best_fit_decreasing(np.array([1, 12, 9, 9]), 20).tolist() == [1, 0, 1, 1]


def test_exchanging_chunks_between_suboptimal_partitions_reduces_sequence_count(spark):
    rng = random.Random(3)
    chunks = table(
        spark, [(n, 0, rng.randint(20, 55)) for n in range(3000)], PIECE_SCHEMA
    )
    baseline, exchanged = (
        pack_chunks(chunks, 100, partition_pieces=60, max_exchanges=n) for n in (0, 2)
    )
    assert count_sequences(exchanged.pieces.collect(), 100) < count_sequences(
        baseline.pieces.collect(), 100
    )
    assert rows(exchanged.pieces.select(*chunks.columns)) == rows(chunks)
    certificates = exchanged.certificates.collect()
    assert {row.attempt for row in certificates} == {0, 1, 2}
    assert min(row.sequences - row.lower_bound for row in certificates) == 0
    repartitioned = pack_chunks(
        chunks.repartition(3), 100, partition_pieces=60, max_exchanges=2
    )
    assert rows(repartitioned.pieces) == rows(exchanged.pieces)


@pytest.mark.parametrize("file", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a " * 64,
        " \u0301a 's ' s",
        generate_text(1, 50_000),
    ]
    texts += [
        "End. end.. . ,Ça, J\u030c. IT'S. ß? 7. a-B; <|ENDOFTEXT|>. <|endoftext|>. İ! ×."
    ]
    chunks = tokenize_and_chunk(
        with_clashing_columns(documents(spark, texts)),
        jobs.tokenizer_path(file),
        64,
        end_id=1,
    )
    assert rows(chunks) == list(expected_pieces(enumerate(texts), file, 64))


def test_assembles_sequences_with_duplicate_and_null_doc_ids(spark):
    docs = documents(spark, ["a b", "a b", None, "c " * 9], [1, 1, None, 2])
    chunks = tokenize_and_chunk(
        docs, jobs.tokenizer_path(jobs.PACKING_TOKENIZER_FILE), 8, end_id=1
    )
    packed = pack_chunks(with_clashing_columns(chunks), 8).pieces
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert count_sequences(packed.collect(), 8) == len(sequences) == 3
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed.collect()
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            jobs.build_document_chunks(documents(spark, [])), 8
        ).pieces.collect()
        == []
    )
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        pack_chunks(table(spark, [(1, 0, 9)], PIECE_SCHEMA), 8)


def test_packing_job_packs_all_chunks_into_minimum_sequences(spark, data_dir):
    texts = rows(
        jobs.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(texts, jobs.PACKING_TOKENIZER_FILE, 4096)
    ]
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == expected
    assert count_sequences(packed_rows, 4096) == lower_bound(
        [row.length for row in packed_rows], 4096
    )
