"""Input tables, stored as ``<table>.parquet`` in one directory and read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from forkcast.schemas import TABLE_SCHEMAS
from forkcast.sources.locations import Location


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def write_table(df: DataFrame, data_dir: str, table: str) -> None:
    """Write an input table to ``data_dir``. Fails if the table already exists."""
    df.write.parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the table as a stream that picks up new files as they arrive."""
    if not (Location(spark, data_dir) / f"{table}.parquet").exists():
        raise FileNotFoundError(f"{data_dir}/{table}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspections")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspection_updates")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_requests")


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read borough names and their WKB boundary geometries, which are passed through unparsed."""
    return read_table(spark, data_dir, "borough_shapes")
