"""Null imputation and value cleaning.

Operators that need a statistic compute it eagerly and embed it in the query plan as a literal,
so the result is a plain projection of their input.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.numbers import parse_number
from forkcast.functions.text import map_values, strip
from forkcast.operators.columns import numeric_columns, text_columns
from forkcast.operators.quantiles import RankIndex, medians
from forkcast.operators.trimming import in_range
from forkcast.scratch import materialize
from forkcast.session import map_concurrently

MISSING = "N/A"
# String forms of a missing value that was cast to string upstream.
MISSING_TOKENS = ("nan", "NaN")
OVERALL = "overall"

Bands = Mapping[str, tuple[float, float]]
"""Named half-open ranges: lower bound inclusive, upper bound exclusive."""


def coerce_numeric(df: DataFrame, col: str) -> DataFrame:
    """Parse a string column as doubles. Anything other than a finite decimal number becomes null."""
    return df.withColumn(col, parse_number(F.col(col)))


def _band_value_columns(value: Column, bands: Bands) -> dict[str, Column]:
    ranges = {**bands, OVERALL: (-math.inf, math.inf)}
    return {
        name: F.when(in_range(value, *bounds, "left"), value)
        for name, bounds in ranges.items()
    }


def band_medians(df: DataFrame, col: str, bands: Bands) -> dict[str, float | None]:
    """Return the exact median of each band, plus the median of all values under the ``OVERALL`` key."""
    return medians(df, _band_value_columns(F.col(col), bands))


def impute_by_band(
    df: DataFrame,
    col: str,
    by: str,
    bands: Bands,
    unbanded_labels: Sequence[str] = (),
    origin: str | None = None,
    fill_rest: bool = False,
) -> DataFrame:
    """Impute nulls in ``col`` with the median of the band named in the ``by`` column.

    Rows whose ``by`` is null or in ``unbanded_labels`` get the overall median. Remaining nulls are left as is or,
    with ``fill_rest``, get the median of the partially imputed column, which requires no extra scan.
    The optional ``origin`` column records each value's source: 'given', 'band', 'overall', 'rest' or null.
    """
    value, label = F.col(col), F.col(by)
    masks = {
        **{band: label == band for band in bands},
        OVERALL: label.isNull() | label.isin(*unbanded_labels),
    }
    null_markers = {
        (name, "gaps"): F.when(value.isNull() & mask, 0)
        for name, mask in masks.items()
        if fill_rest
    }
    # Pre-aggregate so each row's value is evaluated once, instead of once per band and pass.
    counts_df = df.groupBy(col, F.when(value.isNull(), label).alias(by)).agg(
        F.count("*").alias("_copies")
    )
    index = RankIndex(
        materialize(counts_df, "counted-values"),
        _band_value_columns(value, bands) | null_markers,
        "_copies",
    )
    fill_values = {name: median for name, (median,) in index.quantiles([0.5]).items()}
    sources = {
        "given": value,
        "band": map_values(label, {band: fill_values[band] for band in bands}),
        OVERALL: F.when(masks[OVERALL], fill_values[OVERALL]),
    }
    columns = {col: F.coalesce(*sources.values())}
    if origin:
        columns[origin] = F.coalesce(
            *(F.when(source.isNotNull(), name) for name, source in sources.items())
        )
    if fill_rest:
        imputed = (
            (fill_values[name], index.sizes[name, "gaps"])
            for name in masks
            if fill_values[name] is not None
        )
        fallbacks = {col: index.median_with(OVERALL, imputed), origin: "rest"}
        columns = {
            name: F.coalesce(column, F.lit(fallbacks[name]))
            for name, column in columns.items()
        }
    return df.withColumns(columns)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls in each column of ``values`` with the corresponding constant."""
    return df.withColumns(
        {col: F.coalesce(F.col(col), F.lit(value)) for col, value in values.items()}
    )


def fill_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill null and NaN in numeric columns with the column's exact median. The columns are cast to double."""
    col_medians = medians(df, numeric_columns(df, cols))
    nan_free_df = df.withColumns(
        {col: F.nanvl(F.col(col).cast("double"), F.lit(None)) for col in col_medians}
    )
    return fill_constants(nan_free_df, col_medians)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value. Ties go to the smallest value."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Return the most frequent non-null value of each string column. Ties go to the smallest value.

    Each column is aggregated separately, so high-cardinality columns do not slow down low-cardinality ones.
    """

    def compute_mode(col: str) -> str | None:
        counts_df = (
            df.select(F.col(col).alias("value")).dropna().groupBy("value").count()
        )
        top_row = counts_df.orderBy(F.desc("count"), "value").first()
        return top_row["value"] if top_row else None

    return dict(zip(cols, map_concurrently(df.sparkSession, compute_mode, cols)))


def fill_mode(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in string columns with the column's mode. All-null columns are left unchanged."""
    return fill_constants(df, column_modes(df, text_columns(df, cols)))


def normalize_missing(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    tokens: Sequence[str] = MISSING_TOKENS,
    fill_value: str = MISSING,
) -> DataFrame:
    """Replace strings that are null, or exactly match one of ``tokens``, with ``fill_value``."""
    return df.withColumns(
        {
            col: F.when(~F.col(col).isin(*tokens), F.col(col)).otherwise(fill_value)
            for col in text_columns(df, cols)
        }
    )


def strip_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from string columns."""
    return df.withColumns({col: strip(F.col(col)) for col in text_columns(df, cols)})


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace values in ``col`` according to ``mapping``. Unmapped values are left unchanged."""
    return df.replace(dict(mapping), subset=[col])


def fill_remaining_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Apply a build's final fallback imputation: the median for numeric columns and 'N/A' for string columns."""
    return normalize_missing(fill_median(df, cols), cols)
