import random
import re
from collections import Counter

from forkcast.llm import jobs
from forkcast.llm.quality import LINE_RULES, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import physical_plan, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated,
    )
    return *counts, len(words) < 20 or 100 * num_repeated > 30 * len(words)


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    alphabet = ["a ", "a ", "é\n", "\r\n", "<#>\t"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts[:5],
        generate_text(1, 300_000),
        f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
    ]
    result = apply_quality_rules(with_clashing_columns(documents(spark, texts)))
    assert rows(result.select("doc_id", *METRIC_COLUMNS)) == [
        (i, *expected_metrics(text or "")) for i, text in enumerate(texts)
    ]
    assert result.where("base_failed AND kept").isEmpty()


def test_each_line_rule_removes_only_its_matching_line(spark):
    # One synthetic boilerplate or junk line per rule.
    first = generate_text(1, 40)
    last = f"{generate_text(2, 40)} A trailing word\n\nYes."
    junk_lines = [
        "Skip to top",
        "Buy!!! now!!! $$$",
        "Home | About us.",
        "All Rights Reserved.",
        "Yes.",
        "ha " * 5 + "ha.",
    ]
    texts = [f"{first}\n{last}\n{line}" for line in junk_lines]
    results = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    for rule, row in zip(LINE_RULES, results, strict=True):
        assert row.failed_lines.asDict() == {
            name: int(name == rule) for name in LINE_RULES
        }
        assert row.kept and row.clean_text == f"{first}\n{last}"


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(generate_text(1, 30).split())
    texts = [
        f"{generate_text(2, 100)}\n{menu}",
        f"{generate_text(2, 25)}\n{menu}",
        f"{generate_text(3, 40)} See our privacy policy.",
    ]
    result = apply_quality_rules(documents(spark, texts))
    assert rows(result.where("NOT base_failed").select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark, data_dir):
    plan = physical_plan(
        apply_quality_rules(jobs.read_corpus_table(spark, data_dir, "documents")).where(
            "kept"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_quality_job_matches_labels(spark, data_dir):
    report = jobs.quality_report(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert rows(
        report.where("NOT base_failed").select("quality", "kept").distinct()
    ) == [(0, False), (1, True)]
