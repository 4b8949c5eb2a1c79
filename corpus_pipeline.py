"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema, with ``n_chars``
recomputed wherever the text was shortened. Cheap filters run first to reduce the input to the expensive stages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import jobs
from forkcast.llm.packing import pack_chunks
from forkcast.llm.quality import apply_quality_rules
from forkcast.llm.simhash import drop_near_duplicates
from forkcast.llm.substring_dedup import text_without_spans, remove_duplicate_substrings
from forkcast.scratch import scratch_folder, scratch_scope, write_and_read_back

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    is_changed = ~text.eqNullSafe(F.col("text"))
    n_chars = F.when(is_changed, F.length(text)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules or have null or empty text."""
    return _replace_text(apply_quality_rules(docs).where("kept"), F.col("clean_text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, using a model fit on ``sf_dir``'s labels."""
    return (
        jobs.build_toxicity_model(spark, sf_dir)
        .score(docs)
        .where(~F.col("toxic"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents that become empty as a result."""
    deduped_df = remove_duplicate_substrings(docs).where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    return _replace_text(deduped_df, text_without_spans(F.col("text"), F.col("spans")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and sequence position. Empty text yields one token."""
    return pack_chunks(jobs.build_document_chunks(docs), jobs.SEQUENCE_TOKENS).pieces


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = write_and_read_back(
                stage(spark, jobs.spread(docs), sf_dir), f"{stage_dir.path}/rows"
            )
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
