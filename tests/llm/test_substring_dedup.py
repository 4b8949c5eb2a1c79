import hashlib
import os
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast.llm import jobs
from forkcast.llm.bwt import merge_bwts, find_repeated_starts, build_suffix_array
from forkcast.llm.substring_dedup import text_without_spans, remove_duplicate_substrings
from forkcast.llm.texts import byte_view
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows

short_texts = st.lists(
    st.text("ab\0é", max_size=25).map(str.encode), min_size=1, max_size=6
)


def brute_force_dedup(texts, window):
    """Yield the removed spans and remaining bytes of each text, computed by counting every window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = True
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), duplicate_mask.__getitem__)
            if removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def found(result):
    return [
        ([tuple(span) for span in row.spans], row.kept)
        for row in result.orderBy("doc_id").collect()
    ]


@settings(deadline=None)
@given(short_texts)
def test_merge_bwts_returns_suffix_order_and_lcp_array(texts):
    bwts, suffixes = [], []
    for text in texts:
        symbols = np.append(np.frombuffer(text, np.uint8) + 1, np.uint8(0))
        suffix_array = build_suffix_array(symbols)
        bwts.append(symbols[suffix_array - 1])
        suffixes += [text[start:] for start in suffix_array]
    interleave, lcp = merge_bwts(bwts, depth=100)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@pytest.mark.parametrize("depth", [1, 7, 60])
def test_merge_bwts_sorts_near_duplicates_up_to_depth(depth):
    rng = np.random.default_rng(0)
    texts = np.tile(rng.integers(1, 4, 80, np.uint8), (40, 1))
    texts[np.arange(30), rng.integers(80, size=30)] = rng.integers(1, 5, 30)
    shards = [np.append(text, np.uint8(0)) for text in texts]
    suffix_arrays = [build_suffix_array(symbols) for symbols in shards]
    prefixes = [
        text[start : start + depth].tobytes()
        for text, sa in zip(texts, suffix_arrays)
        for start in sa
    ]
    interleave, lcp = merge_bwts(
        [symbols[sa - 1] for symbols, sa in zip(shards, suffix_arrays)], depth
    )
    merged = [prefixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(prefixes))) and merged == sorted(
        prefixes
    )
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@settings(deadline=None)
@given(short_texts, st.integers(1, 8))
def test_find_repeated_starts_flags_exactly_the_repeated_windows(texts, window):
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    expected = [
        window_counts[text[i : i + window]] > 1
        for text in texts
        for i in range(len(text))
    ]
    assert (
        find_repeated_starts(*byte_view(pa.array(texts, pa.binary())), window).tolist()
        == expected
    )


@pytest.mark.parametrize("window, max_group", [(200, 2048), (200, 3), (3, 5)])
def test_dedup_matches_brute_force(spark, window, max_group):
    passage = generate_text(0, 70)
    boundary_text = "".join(map(str, range(100, 200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage} {generate_text(-n - 99, 40)}"
            for n in range(1, 30)
        ),
        *[generate_text(31, 60)] * 3,
        f"<{boundary_text[:200]}> ({boundary_text[50:249]})",
        f"[{boundary_text[:200]}] {{{boundary_text[50:249]}}}",
        "x" * 200,
        "y" * 201,
        "ab" * 500 + generate_text(32, 50) + "é" * 300,
        f"{generate_text(33, 45)} | {generate_text(33, 45)}",
        f"{generate_text(34, 11_500)} {passage * 20} {generate_text(35, 12_000)}",
    ]
    result = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, texts)), window, max_group=max_group
    )
    assert found(result) == list(brute_force_dedup(texts, window))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, as_if_large):
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 60) + generate_text(4, 60),
        generate_text(4, 60) + generate_text(5, 60),
        None,
    ]
    result = remove_duplicate_substrings(
        documents(spark, texts, [1, 1, 1, None, None, None])
    )
    assert sorted(found(result)) == sorted(brute_force_dedup(texts, 200))
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_remaining_text_has_no_partial_utf8_characters(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["aä-shared-éb", "cĤ-shared-èd", "whole", None]), window=6
    )
    texts_df = deduped_df.select(
        "doc_id", text_without_spans(F.col("text"), F.col("spans")).alias("text")
    )
    assert rows(texts_df) == [(0, "ab"), (1, "cd"), (2, "whole"), (3, None)]


def test_job_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *rows(
            jobs.read_corpus_table(spark, data_dir, "documents").select(
                "doc_id", "text"
            )
        )
    )
    assert rows(jobs.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (spans, deduped) in zip(
            ids, texts, brute_force_dedup(texts, 200)
        )
    ]
