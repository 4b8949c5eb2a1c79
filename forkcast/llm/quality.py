"""Line-level quality filtering: remove non-prose lines, then filter documents by the fraction of text removed."""

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.frames import map_texts, unwrap, wrap
from forkcast.llm.texts import (
    as_lists,
    as_numpy,
    sizes_to_bounds,
    byte_view,
    changes,
    list_bounds,
    parent_indices,
    split_words,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = ("|", ">", ">>", "»", "›", "•", "·", "/", "::")
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
# Common phrases in legal footers, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "terms of use",
    "terms of service",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

LINE_RULES = (
    "unpunctuated",
    "overpunctuated",
    "navigation",
    "boilerplate",
    "repeated",
    "stuttering",
)
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_FIELDS),
        "base_failed boolean, kept boolean, lost_share double",
        f"failed_lines struct<{', '.join(f'{rule}: long' for rule in LINE_RULES)}>",
        "clean_text string",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    """Maximum fraction of a document's non-whitespace characters that may be removed."""
    max_marks_per_word: float = 1.5
    max_menu_item_words: float = 4.0
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    """Longer lines are treated as prose even if they contain a boilerplate phrase."""


def apply_quality_rules(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag for each full text. Does not trigger a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. A non-blank line is removed, and counted in
    ``failed_lines``, if it matches any of these rules:

    - ``unpunctuated``: it has no sentence-ending punctuation;
    - ``overpunctuated``: it has too many punctuation marks for its word count;
    - ``navigation``: it consists of short items between menu separators;
    - ``boilerplate``: it is short and contains a boilerplate phrase;
    - ``repeated``: it duplicates an earlier line in the same text;
    - ``stuttering``: most of its words repeat the previous word.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` (words covered by a repeated n-gram). ``base_failed`` flags documents
    that are too short or too repetitive. All others are kept unless ``lost_share`` exceeds the limit.

    A null text is treated as empty: its metrics are 0 and it is not kept. Rows are processed independently, and
    empty input yields empty output.
    """
    reports_df = wrap(
        docs_df,
        report=map_texts(
            lambda texts: _compute_quality_report(texts, rules),
            text_col,
            _REPORT_SCHEMA,
            at_once=1 << 20,
        ),
    )
    return unwrap(
        reports_df,
        **{
            name: F.col("report")[name]
            for name in reports_df.schema["report"].dataType.names
        },
    )


def _compute_quality_report(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_line_offsets = list_bounds(line_lists)
    words, line_word_offsets = split_words(lines)
    words = words.dictionary_encode()
    text_word_offsets = line_word_offsets[text_line_offsets]
    failure_masks = _evaluate_line_rules(
        lines, text_line_offsets, words, line_word_offsets, rules
    )
    is_removed = np.logical_or.reduce(list(failure_masks.values()))

    line_chars = segment_sums(
        as_numpy(pc.utf8_length(words.dictionary).take(words.indices)),
        line_word_offsets,
    )
    n_words = np.diff(text_word_offsets)
    word_chars = segment_sums(line_chars, text_line_offsets)
    n_repeat_words = segment_sums(
        _repeated_ngram_mask(
            as_numpy(words.indices), text_word_offsets, rules.repeat_window
        ),
        text_word_offsets,
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = segment_sums(
        line_chars * is_removed, text_line_offsets
    ) / np.maximum(word_chars, 1)
    failed_line_counts = [
        segment_sums(failure_masks[rule], text_line_offsets) for rule in LINE_RULES
    ]
    report = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(
            _count_chars_per_word(words, SYMBOLS), text_word_offsets
        ),
        "n_dup_lines": segment_sums(failure_masks["repeated"], text_line_offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        "lost_share": removed_fraction,
        "failed_lines": pa.StructArray.from_arrays(failed_line_counts, LINE_RULES),
        "clean_text": pc.binary_join(
            as_lists(
                lines.filter(~is_removed),
                sizes_to_bounds(~is_removed)[text_line_offsets],
            ),
            "\n",
        ),
    }
    return pa.StructArray.from_arrays(list(report.values()), list(report))


def _evaluate_line_rules(
    lines: pa.Array,
    text_line_offsets: np.ndarray,
    words: pa.DictionaryArray,
    line_word_offsets: np.ndarray,
    rules: QualityRules,
) -> dict[str, np.ndarray]:
    """Return a boolean mask of the failing lines for each rule."""
    n_words = np.diff(line_word_offsets)
    word_ids = as_numpy(words.indices)
    n_punctuation = segment_sums(
        _count_chars_per_word(words, punctuation), line_word_offsets
    )
    n_separators = segment_sums(
        as_numpy(pc.is_in(words.dictionary, pa.array(MENU_SEPARATORS)))[word_ids],
        line_word_offsets,
    )
    n_adjacent_repeats = segment_sums(
        ~changes(word_ids) & ~changes(parent_indices(line_word_offsets)),
        line_word_offsets,
    )

    short_line_indices = np.flatnonzero(n_words <= rules.max_boilerplate_words)
    is_boilerplate = np.zeros(len(lines), bool)
    lowercase_lines = pc.ascii_lower(lines.take(short_line_indices))
    for phrase in rules.boilerplate_phrases:
        is_boilerplate[short_line_indices] |= as_numpy(
            pc.match_substring(lowercase_lines, phrase)
        )

    is_duplicate = np.ones(len(lines), bool)
    dedup_keys = parent_indices(text_line_offsets) * len(lines) + as_numpy(
        lines.dictionary_encode().indices
    )
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    failure_masks = {
        "unpunctuated": ~as_numpy(pc.match_substring_regex(lines, SENTENCE_END)),
        "overpunctuated": n_punctuation > 1 + rules.max_marks_per_word * n_words,
        "navigation": (n_separators > 0)
        & (n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)),
        "boilerplate": is_boilerplate,
        "repeated": is_duplicate,
        "stuttering": 2 * n_adjacent_repeats > n_words + 1,
    }
    return {rule: mask & (n_words > 0) for rule, mask in failure_masks.items()}


def _count_chars_per_word(
    words: pa.DictionaryArray, ascii_characters: str
) -> np.ndarray:
    data, offsets = byte_view(words.dictionary)
    byte_lookup = np.bincount(list(ascii_characters.encode()), minlength=256)
    return segment_sums(byte_lookup.take(data), offsets)[as_numpy(words.indices)]


def _repeated_ngram_mask(
    word_ids: np.ndarray, text_word_offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by an n-gram that occurs more than once in the same text."""
    if len(word_ids) < ngram_size:
        return np.zeros(len(word_ids), bool)
    text_indices = parent_indices(text_word_offsets).astype(word_ids.dtype)
    starts = np.flatnonzero(
        text_indices[: len(text_indices) - ngram_size + 1]
        == text_indices[ngram_size - 1 :]
    )
    keys = np.column_stack(
        (text_indices[starts], sliding_window_view(word_ids, ngram_size)[starts])
    ).ravel()
    packed_keys = pa.Array.from_buffers(
        pa.binary(keys.itemsize * (ngram_size + 1)),
        len(starts),
        [None, pa.py_buffer(keys)],
    )
    ngram_ids = as_numpy(packed_keys.dictionary_encode().indices)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    coverage_deltas = np.zeros(len(word_ids) + 1, np.int32)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + ngram_size] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
