"""Jobs that run each corpus operator with its production settings on a full table in ``data_dir``.

Each job returns one row of digests per input row, which is enough to audit a run or compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm.byte_bpe import ByteBpe, read_ranks
from forkcast.llm.packing import tokenize_and_chunk, pack_chunks
from forkcast.llm.quality import apply_quality_rules
from forkcast.llm.sharding import assign_shards
from forkcast.llm.simhash import cluster_near_duplicates
from forkcast.llm.substring_dedup import remove_duplicate_substrings
from forkcast.llm.top_k import quantize, top_k_search
from forkcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    labelled_examples,
    train_toxicity,
)
from forkcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    alias_edges,
    filter_urls,
    create_rule_table,
)
from forkcast.llm.warc_reader import read_warc
from forkcast.llm.warc_writer import PAGE_ID, REFERS_TO_PAGE_ID, write_warc
from forkcast.operators.skew import ensure_min_partitions
from forkcast.scratch import scratch_path

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
QUERY_EVERY, NEIGHBOURS = 50, 5
HOLDOUT_MODULUS = 5
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def spread(docs_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files so that it uses all cores."""
    return ensure_min_partitions(docs_df, "doc_id")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_cols
        )
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and any URLs connected to it by redirects or canonical links."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages_df.select("page_id", "url"),
        create_rule_table(spark, URL_RULES),
        alias_edges(pages_df),
    ).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards with equal row counts, and report each document's stored size and checksum.

    The sharding strategy (``law``) balances row counts, so adding a shard requires a full reshuffle and
    ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    record_size = F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES
    docs_df = read_corpus_table(spark, data_dir, "documents")
    digests_df = docs_df.select(
        "doc_id",
        record_size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(digests_df, "doc_id", SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding")).alias("embedding")
    )
    return top_k_search(
        vectors_df.where(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and report the removed and remaining content per document."""
    digest_cols = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "kept", 256
    ).alias("kept_sha256")
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs_df).select(
        "doc_id", "n_bytes", "n_removed", *digest_cols
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of the token ids and decoded bytes."""
    bpe = ByteBpe(read_ranks(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)))
    return bpe.decode(bpe.encode(_read_documents(spark, data_dir)).drop("text")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train and calibrate the toxicity model on the labelled documents, holding out one fifth for testing."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_held_out()
    )
    return train_toxicity(
        labelled_examples(
            read_corpus_table(spark, data_dir, "documents"), train_labels_df
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. ``predicted`` uses a 0.5 threshold and ``toxic`` a per-language one."""
    scored_df = build_toxicity_model(spark, data_dir).score(
        _read_documents(spark, data_dir, "lang")
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "toxic",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC with large payloads deduplicated, then read them back and summarise each record."""
    archive_dir = archive_dir or scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    payload = F.col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        headers[PAGE_ID.lower()].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length(payload))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1(payload))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers[REFERS_TO_PAGE_ID.lower()].cast("long").alias("refers_to"),
    )


def build_document_chunks(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into chunks that fit in a training sequence."""
    return tokenize_and_chunk(
        docs_df,
        tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into 4,096-token sequences, and report each chunk's position and checksum."""
    chunks_df = build_document_chunks(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its failed line count per rule, and whether it passes the filter."""
    return apply_quality_rules(_read_documents(spark, data_dir)).drop(
        "text", "clean_text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
