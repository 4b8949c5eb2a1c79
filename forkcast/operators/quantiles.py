"""Compute quantiles of several columns at once, without sorting or collecting the values.

Spark's ``percentile`` holds every distinct value in one task. Here each pass builds a histogram with a
bounded number of bins, and the next pass refines the bins that contain a target rank. Counts and scores
are resolved in the first pass; no double column needs more than six passes.
"""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 64
BINS_PER_ZOOM = 4096

Series = Sequence[str] | Mapping[Hashable, Column]
"""Column names or named expressions. Nulls and NaNs are ignored."""
Quantiles = dict[Hashable, list[float | None]]


class _Bin(NamedTuple):
    """A histogram bin of one series, covering values from ``low`` to ``high`` and starting at rank ``first``."""

    series: int
    low: float
    high: float
    first: int
    size: int

    def holds(self, series: int, rank: int) -> bool:
        return series == self.series and self.first <= rank < self.first + self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bin, or None if the bin's bounds do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.size - 1 else None

    def finer_bin(self, value: Column) -> Column:
        """Return the ascending sub-bin index of ``value``: log-scale for an unbounded range, otherwise equal-width."""
        if math.isfinite(self.high - self.low):
            return F.floor(
                (value - self.low) / (self.high - self.low) * BINS_PER_ZOOM
            ).cast("double")
        magnitude = F.rint((F.log2(F.abs(value)) + 1100) * BINS_PER_DOUBLING)
        return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _normalize_series(series: Series) -> dict[Hashable, Column]:
    columns = (
        series
        if isinstance(series, Mapping)
        else {name: F.col(name) for name in series}
    )
    return {
        name: F.nanvl(column.cast("double"), F.lit(None))
        for name, column in columns.items()
    }


def _subdivide(values_df: DataFrame, bins: Sequence[_Bin]) -> list[_Bin]:
    """Split each of ``bins`` into its non-empty sub-bins in a single pass over the data."""
    entries = []
    for parent in bins:
        value = values_df[parent.series]
        entry = F.struct(value.alias("value"), parent.finer_bin(value).alias("part"))
        entries.append(F.when(value.between(parent.low, parent.high), entry))
    histogram = (
        values_df.select(
            F.posexplode(F.array(*entries)).alias("parent", "entry"), "copies"
        )
        .where(F.col("entry").isNotNull())
        .groupBy("parent", "entry.part")
        .agg(F.min("entry.value"), F.max("entry.value"), F.sum("copies"))
        .collect()
    )
    next_rank = [parent.first for parent in bins]
    sub_bins = []
    for parent, _, low, high, size in sorted(histogram):
        sub_bins.append(_Bin(bins[parent].series, low, high, next_rank[parent], size))
        next_rank[parent] += size
    return sub_bins


def _values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], wanted: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    """Refine ``bins`` until the value at each (series, rank) pair in ``wanted`` is resolved."""
    resolved = {}
    while True:
        unresolved_bins = set()
        for series, rank in wanted - resolved.keys():
            containing_bin = next(
                candidate for candidate in bins if candidate.holds(series, rank)
            )
            if (value := containing_bin.value_at(rank)) is None:
                unresolved_bins.add(containing_bin)
            else:
                resolved[series, rank] = value
        if not unresolved_bins:
            return resolved
        bins = _subdivide(values_df, sorted(unresolved_bins))


def _interpolate(lower: float, upper: float, position: float) -> float:
    return (
        lower
        if lower == upper
        else lower + (upper - lower) * (position - math.floor(position))
    )


class RankIndex:
    """Histogram index for order-statistic queries on several series. All queries share the first pass.

    For pre-aggregated input, ``copies`` names the column that holds each row's frequency.
    """

    def __init__(self, df: DataFrame, series: Series, copies: str | None = None):
        columns = _normalize_series(series)
        self._numbers = {name: i for i, name in enumerate(columns)}
        series_cols = [
            column.alias(f"series_{i}") for i, column in enumerate(columns.values())
        ]
        self._values = df.select(
            *series_cols, (F.col(copies) if copies else F.lit(1)).alias("copies")
        )
        root_bins = [_Bin(i, -math.inf, math.inf, 0, 0) for i in range(len(columns))]
        self._bins = _subdivide(self._values, root_bins) if root_bins else []
        end_ranks = {
            sub_bin.series: sub_bin.first + sub_bin.size for sub_bin in self._bins
        }
        self.sizes = {name: end_ranks.get(i, 0) for name, i in self._numbers.items()}

    def quantiles(self, probs: Sequence[float]) -> Quantiles:
        """Return each series' quantiles, linearly interpolated at rank ``p * (n - 1)``; None for an empty series."""
        positions = {
            (i, p): p * (size - 1)
            for i, size in enumerate(self.sizes.values())
            if size
            for p in probs
        }
        wanted = {
            (i, round_fn(pos))
            for (i, _), pos in positions.items()
            for round_fn in (math.floor, math.ceil)
        }
        resolved = _values_at_ranks(self._values, self._bins, wanted)

        def quantile(i: int, pos: float | None) -> float | None:
            return (
                None
                if pos is None
                else _interpolate(
                    resolved[i, math.floor(pos)], resolved[i, math.ceil(pos)], pos
                )
            )

        return {
            name: [quantile(i, positions.get((i, p))) for p in probs]
            for name, i in self._numbers.items()
        }

    def median_with(
        self, name: Hashable, extra_values: Iterable[tuple[float, int]]
    ) -> float | None:
        """Return the median a series would have after adding the ``(value, copies)`` pairs in ``extra_values``."""
        i, size = self._numbers[name], self.sizes[name]
        values, copies = zip((-math.inf, 0), *sorted(extra_values))
        cumulative_counts = list(accumulate(copies))
        if (pos := (size + cumulative_counts[-1] - 1) / 2) < 0:
            return None
        middle_ranks = math.floor(pos), math.ceil(pos)
        wanted = {
            (i, rank - n)
            for rank in middle_ranks
            for n in cumulative_counts
            if 0 <= rank - n < size
        }
        resolved = _values_at_ranks(self._values, self._bins, wanted)

        def value_at(rank: int) -> float:
            # The n smallest extra values occupy some of the ranks up to this one; the series supplies the rest.
            series_values = (
                resolved.get((i, rank - n), -math.inf if rank < n else math.inf)
                for n in cumulative_counts
            )
            return min(map(max, values, series_values))

        return _interpolate(*map(value_at, middle_ranks), pos)


def exact_quantiles(df: DataFrame, series: Series, probs: Sequence[float]) -> Quantiles:
    """Return each series' quantiles, linearly interpolated at rank ``p * (n - 1)``; None for an empty series."""
    return RankIndex(df, series).quantiles(probs)


def quantile_sketches(
    df: DataFrame, series: Series, probs: Sequence[float], rank_error: float
) -> DataFrame:
    """Summarize each series in one pass as a row of ``column_name``, ``num_rows`` and approximate ``quantiles``."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(column).alias("num_rows"),
            F.percentile_approx(column, list(probs), math.ceil(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        for name, column in _normalize_series(series).items()
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def approx_quantiles(
    df: DataFrame, series: Series, probs: Sequence[float], rank_error: float
) -> Quantiles:
    """Approximate ``exact_quantiles`` in a single pass. Results may be off by up to ``rank_error * n`` ranks."""
    rows = quantile_sketches(df, series, probs, rank_error).collect()
    return {row.column_name: row.quantiles or [None] * len(probs) for row in rows}


def medians(df: DataFrame, series: Series) -> dict[Hashable, float | None]:
    """Return each series' exact median, averaging the two middle values when the count is even."""
    return {
        name: median for name, (median,) in exact_quantiles(df, series, [0.5]).items()
    }
