"""Readers and writers for CSV and JSON files."""

from pyspark.sql import DataFrame, SparkSession

# RFC 4180 quoting: a backslash is not an escape character.
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}


def write_features_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per task to a new directory, preserving whitespace, quotes and line breaks."""
    df.write.options(**_CSV_DIALECT).csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_features_csv(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the output of ``write_features_csv``, failing on any row or header that does not match ``schema``.

    Feature tables contain no nulls, so empty string fields are read as empty strings. If no schema is given,
    it is inferred, which requires an extra pass and parses digit-only strings as numbers.
    """
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None).na.fill("")


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read files that each contain one JSON array of flat objects. Missing keys are read as null.

    If no schema is given, the columns are the union of all keys, typed as strings.
    """
    return spark.read.json(
        path, schema=schema, multiLine=True, primitivesAsString=True, mode="FAILFAST"
    )
