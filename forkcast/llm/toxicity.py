"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkcast.llm.frames import (
    map_texts,
    broadcast_per_worker,
    checkpoint_and_cleanup,
    unwrap,
    non_null_utf8,
    wrap,
)
from forkcast.llm.text_cnn import CnnLearner, TextCnn
from forkcast.operators.joins import is_small, lookup_join
from forkcast.scratch import scratch_path, scratch_scope, write_and_read_back

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
CALIBRATION_SHARE = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCnn
    thresholds: DataFrame
    """``(lang, threshold)`` for each language with enough labelled examples to calibrate."""

    def score(
        self, docs: DataFrame, text_col: str = "text", lang_col: str = "lang"
    ) -> DataFrame:
        """Add a full-text ``score`` between 0 and 1, the language's ``threshold``, and a ``toxic`` flag.

        The score depends only on the text, and null and empty texts get the same score. Null or uncalibrated
        languages use ``DEFAULT_THRESHOLD``. Rows are scored independently, and empty input returns an empty DataFrame.
        """
        scored = wrap(
            docs,
            lang=F.col(lang_col),
            score=_score_column(docs.sparkSession, self.network, text_col),
        )
        thresholds = (
            F.broadcast(self.thresholds)
            if is_small(self.thresholds)
            else self.thresholds
        )
        score = F.col("score")
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        joined = scored.join(thresholds, "lang", "left")
        return unwrap(
            joined, score=score, threshold=threshold, toxic=score >= threshold
        )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic"
) -> DataFrame:
    """Return ``(text, lang, label)`` for labelled documents, ignoring null labels and taking the max label per id."""
    labels_by_id = labels.where(F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")
    )
    max_labels = checkpoint_and_cleanup(
        labels_by_id.agg(F.max(label_col).cast("boolean").cast("int").alias("label")),
        "labels",
    )
    return lookup_join(
        docs.select(F.col(id_col).alias("id"), "text", "lang"),
        max_labels,
        "id",
        "text",
        "inner",
    ).drop("id")


def train_toxicity(
    examples: DataFrame,
    learner: CnnLearner = CnnLearner(),
    max_fit_rows: int = 10_000,
    max_fit_bytes: int = 24 << 20,
    min_calibration_rows: int = 20,
) -> ToxicityModel:
    """Fit the network on a bounded sample of ``(text, lang, label)`` and calibrate it on the remaining examples.

    Distinct, untruncated texts are sampled by hash, up to ``max_fit_rows`` and ``max_fit_bytes``, with each limit
    split evenly between the two labels. ``CALIBRATION_SHARE`` of the texts is always held out, so small datasets
    still have calibration data. Unless both labels are present, the model flags nothing as toxic.
    """
    spark = examples.sparkSession
    path = scratch_path(spark, "thresholds")
    with scratch_scope(spark):
        texts = examples.where(F.col("label").isin(0, 1)).select(
            non_null_utf8("text").alias("text"), "lang", "label"
        )
        hashed = checkpoint_and_cleanup(
            texts.withColumns(
                {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
            ),
            "examples",
        )
        sample_keys = F.broadcast(
            _select_fit_sample(hashed, max_fit_rows // 2, max_fit_bytes // 2)
        )
        network = learner.fit(
            *_collect_sample(hashed.join(sample_keys, ["draw", "label"], "left_semi"))
        )

        holdout = hashed.join(sample_keys, "draw", "left_anti").select(
            "lang", "label", _score_column(spark, network).alias("score")
        )
        return ToxicityModel(
            network,
            write_and_read_back(
                calibrate_thresholds(holdout, min_calibration_rows), path
            ),
        )


def calibrate_thresholds(scored: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``(lang, threshold)`` that maximizes F1 on ``(lang, label, score)`` for each language.

    Ties go to the threshold closest to the default. A language needs at least ``min_rows`` examples of each label.
    Only per-language histograms are shuffled.
    """
    step = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    )
    bin_counts = scored.groupBy("lang", step.alias("step")).agg(
        F.sum("label").alias("hits"), F.count("*").alias("rows")
    )
    histograms = bin_counts.groupBy("lang").agg(
        F.collect_list(F.struct("step", "hits", "rows")).alias("bins")
    )

    def sum_bins(field: str, min_step: Column) -> Column:
        selected_bins = F.filter("bins", lambda bucket: bucket["step"] >= min_step)
        return F.aggregate(
            selected_bins,
            F.lit(0).cast("long"),
            lambda acc, bucket: acc + bucket[field],
        )

    positives = sum_bins("hits", F.lit(0))
    cutoff = F.col("cut")
    is_eligible = F.col("lang").isNotNull() & (
        F.least(positives, sum_bins("rows", F.lit(0)) - positives) >= max(min_rows, 1)
    )
    candidates = histograms.where(is_eligible).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    f1 = 2 * sum_bins("hits", cutoff) / (positives + sum_bins("rows", cutoff))
    threshold = cutoff / THRESHOLD_STEPS
    f1_scores = candidates.select("lang", threshold.alias("threshold"), f1.alias("f1"))
    distance = F.abs(F.col("threshold") - DEFAULT_THRESHOLD)
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), distance, "threshold"
    )
    return (
        f1_scores.withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .select("lang", "threshold")
    )


def _select_fit_sample(
    examples: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    eligible = examples.where(F.pmod("draw", F.lit(100)) >= 100 * CALIBRATION_SHARE)
    hashes, labels = [], []
    for label in (0, 1):
        texts = (
            eligible.where(F.col("label") == label).select("draw", "size").distinct()
        )
        remaining_bytes = bytes_per_label
        for text_hash, size in texts.orderBy("draw").limit(rows_per_label).collect():
            if size <= remaining_bytes:
                remaining_bytes -= size
                hashes.append(text_hash)
                labels.append(label)
    return examples.sparkSession.createDataFrame(
        pa.table({"draw": np.int64(hashes), "label": np.int32(labels)})
    )


def _collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect texts and labels in deterministic order, releasing the copies made while collecting and sorting."""
    table = sample.select("draw", "label", "text").distinct().toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    texts = table["text"].combine_chunks()
    labels = table["label"].to_numpy()
    del table
    pa.default_memory_pool().release_unused()
    return texts, labels


def _score_column(
    spark: SparkSession, network: TextCnn, text_col: str = "text"
) -> Column:
    get_network = broadcast_per_worker(
        spark, vars(network), lambda arrays: TextCnn(**arrays)
    )
    return map_texts(
        lambda texts: pa.array(get_network().score(texts)), text_col, "double"
    )
