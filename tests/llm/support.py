"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "row id key kept score threshold toxic ids bytes digest start end unique spans result report serial number "
    "position length draw fingerprint component label host rule node cause leading _salt _slice num_slices Shard"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE école\u00a0no-break\u3000wide \x00\x1c 🙂🙂 日本語。",
    "it's 'll  x\n\n\ny \n z   ",
    "<|endoftext|> e\u0301 12345 ΣΑΣ İ",
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, "en", None, None if text is None else len(text))
        for i, text in zip(ids, texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CLASHING_NAMES, "a.b")
            if name not in df.columns
        ),
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = [a + b for a in "bdfgklmnprstvzñ" for b in "aeioué"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return (
        " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words)).rstrip(".")
        + "."
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()
