import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast.llm import jobs
from forkcast.llm.text_cnn import CnnLearner, HashedTexts
from forkcast.llm.toxicity import (
    calibrate_thresholds,
    labelled_examples,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import rows

EXAMPLE_SCHEMA = "text string, lang string, label int"
FAST_LEARNER = CnnLearner(buckets=1 << 14, min_steps=150)


def make_synthetic_examples(count, toxic_word="zorblat"):
    """Generate labelled examples, using a nonsense word as a placeholder for toxic language."""
    return [
        (
            f"{generate_text(n, 15)} {toxic_word * (n % 2)} {generate_text(n + 10**6, 15)}",
            "en",
            n % 2,
        )
        for n in range(count)
    ]


def test_gradients_match_finite_differences():
    learner = CnnLearner(
        buckets=64, dimensions=3, filters_per_width=2, min_steps=3, epochs=0
    )
    texts = pa.array(["a b c d", "c a", "", "e f g a b"])
    labels = np.array([1, 0, 0, 1])
    model = learner.fit(texts, labels)
    hashed = HashedTexts.of(texts, learner.buckets)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.score(texts))).sum()

    for name, (indices, gradient) in learner.gradients(model, hashed, labels).items():
        initial_loss = compute_loss()
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        getattr(model, name)[indices] += step
        assert compute_loss() - initial_loss == pytest.approx(
            (step * gradient).sum(), rel=0.05
        ), name
        getattr(model, name)[indices] -= step


def test_wider_filters_learn_word_order():
    def make_text(n):
        return f"{generate_text(n, 5)} {('you zorblat', 'zorblat you')[n % 2]} {generate_text(n + 10**6, 5)}"

    model = CnnLearner(min_steps=600).fit(
        pa.array(map(make_text, range(2000))), np.arange(2000) % 2
    )
    assert (
        (model.score(pa.array(map(make_text, range(2000, 2200)))) >= 0.5)
        == np.arange(200) % 2
    ).mean() > 0.95


def test_two_toxic_words_score_higher_than_one():
    rng = random.Random(0)
    toxic_words = [f"{letter}orblat" for letter in "bcdfghjklmnpqrst"]

    def make_text(n):
        """Generate a text with two placeholder toxic words if ``n`` is odd. Some non-toxic texts contain one."""
        first, second = rng.sample(toxic_words, 2)
        return (
            f"{first * (n % 2 or n % 8 == 0)} {generate_text(n, 10)} {second * (n % 2)}"
        )

    model = CnnLearner().fit(pa.array(map(make_text, range(2000))), np.arange(2000) % 2)
    assert (
        (model.score(pa.array(map(make_text, range(2000, 2400)))) >= 0.5)
        == np.arange(400) % 2
    ).mean() > 0.95


def test_scores_full_text_regardless_of_other_columns(spark):
    model = train_toxicity(
        table(
            spark,
            [*make_synthetic_examples(400), (None, None, 0), ("x", "en", None)],
            EXAMPLE_SCHEMA,
        ),
        FAST_LEARNER,
    )
    filler = generate_text(0, 15) * 20_000
    texts = [filler, f"{filler} ZORBLAT!", "«Zorblat»", "«Zorblat»", *EDGE_CASE_TEXTS]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "lang", F.when(F.col("doc_id") != 3, "en")
    )
    scored = model.score(docs).orderBy("doc_id").collect()
    assert [row.toxic for row in scored] == [False, True, True, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert (
        scored[2].score == pytest.approx(scored[3].score)
        and scored[4].score == scored[5].score
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert model.score(documents(spark, [])).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = []

    class SpyLearner(CnnLearner):
        def fit(self, texts, labels):
            samples.append(texts.to_pylist())
            return FAST_LEARNER.fit(texts, labels)

    examples = table(spark, make_synthetic_examples(300), EXAMPLE_SCHEMA)
    for df, max_bytes in (
        (examples, 10**6),
        (examples.repartition(5), 10**6),
        (examples, 2000),
    ):
        train_toxicity(df, SpyLearner(), max_fit_rows=40, max_fit_bytes=max_bytes)
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert 0 < len("".join(samples[2]).encode()) <= 2000


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs = documents(spark, ["zorblat", None])
    examples = labelled_examples(
        docs, table(spark, [(0, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    )
    assert rows(train_toxicity(examples, FAST_LEARNER).score(docs).select("toxic")) == [
        (False,),
        (False,),
    ]


def test_calibrates_threshold_per_language(spark):
    rng = random.Random(0)
    score_gaps = {
        "low": (0.095, 0.205),
        "high": (0.795, 0.9),
        "even": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    scored = [
        (
            lang,
            label,
            (
                rng.uniform(bounds[1], bounds[1] + 0.004)
                if label
                else rng.uniform(bounds[0] - 0.004, bounds[0])
            ),
        )
        for lang, bounds in score_gaps.items()
        for label in [0, 1] * 20
    ]
    scored += [("rare", 0, 0.0), ("rare", 1, 1.0)]
    thresholds = calibrate_thresholds(
        table(spark, scored, "lang string, label int, score double"), 20
    )
    assert dict(thresholds.collect()) == {"low": 0.2, "high": 0.8, "even": 0.5}


def test_job_meets_min_recall_on_held_out_documents(spark, data_dir):
    corpus_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels = dict(
        jobs.read_corpus_table(spark, corpus_dir, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    scored = jobs.toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        predicted = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) / len(predicted) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = jobs.read_corpus_table(spark, data_dir, "labels")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    baseline, retrained = (
        jobs.build_toxicity_model(spark, path).network
        for path in (data_dir, str(tmp_path))
    )
    assert all(
        np.array_equal(values, getattr(retrained, name))
        for name, values in vars(baseline).items()
    )
