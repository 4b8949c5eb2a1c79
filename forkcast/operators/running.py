"""Running counts, sums and previous values that stay parallel when one key holds much of the data.

A window sends all rows of a key to one task. ``Past`` divides large keys into ordered slices, runs the
window inside each slice, and adds what the key's earlier slices hold. The rows are shuffled once either
way, and without a large key the plan is the plain window.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forkcast.operators.columns import ColumnNames, as_list
from forkcast.operators.joins import is_small
from forkcast.operators.skew import (
    Slices,
    can_reuse_shuffle,
    find_slices,
    estimate_sort_partitions,
)
from forkcast.scratch import materialize


class HistoryWindow:
    """Each row's past: the rows with the same ``keys`` that come earlier in ``order``.

    ``order`` must be unique within a key. Without keys, all rows form one sequence. The input is scanned
    more than once, so it should be cheap to read. Build expressions from the methods below, then evaluate
    them together with ``attach``::

        past = Past(records, "restaurant", ["date", "id"])
        past.attach({"visits": past.count(), "last_score": past.previous(F.col("score"))})

    Pasts of the same rows by different keys can share a sample: pass each its ``slices`` from ``find_slices``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: ColumnNames,
        order: ColumnNames,
        slices: Slices | None = None,
    ):
        self._df = df
        self._slices = slices
        self._keys = as_list(keys)
        self._order = as_list(order)
        self._summed: dict[str, Column] = {}
        self._latest: dict[str, Column] = {}
        self._matched: dict[str, Column] = {}
        self._condition: Column | None = None

    def where(self, condition: Column) -> HistoryWindow:
        """A view that sees only the past rows that meet ``condition``, for use on rows that meet it too.

        Its expressions are attached together with this one's, so the filter costs no second shuffle.
        """
        view = copy(self)
        view._condition = (
            condition if self._condition is None else self._condition & condition
        )
        return view

    def count(self) -> Column:
        """The number of past rows."""
        return F.col("_count") if self._condition is None else self.sum(F.lit(1))

    def count_equal(self, value: Column) -> Column:
        """The number of past rows that have this row's ``value``."""
        return self._request(self._matched, "_equal", _wrap_in_struct(value))

    def sum(self, value: Column) -> Column:
        """The sum of ``value`` over the past rows; 0 if there are none."""
        return self._request(self._summed, "_sum", value)

    def previous(self, value: Column) -> Column:
        """``value`` on the last past row; null if there is none."""
        return self._request(self._latest, "_latest", _wrap_in_struct(value))["value"]

    def _request(
        self, requests: dict[str, Column], prefix: str, value: Column
    ) -> Column:
        name = f"{prefix}_{len(requests)}"
        requests[name] = (
            value if self._condition is None else F.when(self._condition, value)
        )
        return F.col(name)

    def attach(self, columns: Mapping[str, Column]) -> DataFrame:
        """The input with ``columns`` added."""
        slices = self._slices or find_slices(self._df, [self._keys], self._order)[0]
        if not slices.cuts:
            rows = self._within(self._df, self._keys, slices.num_rows)
        else:
            sliced = slices.number(self._df)
            is_large = slices.is_large()
            rows = self._within(sliced, [*self._keys, "_slice"], slices.num_rows)
            rows = self._add_earlier_slices(rows, sliced.where(is_large))
            for name in self._matched:
                rows = self._add_earlier_matches(rows, sliced.where(is_large), name)
        return rows.withColumns(dict(columns)).drop(
            "_slice", "_count", *self._summed, *self._latest, *self._matched
        )

    def _within(self, df: DataFrame, partition: list[str], num_rows: int) -> DataFrame:
        def window(*narrowing: Column) -> WindowSpec:
            return Window.partitionBy(*partition, *narrowing).orderBy(*self._order)

        # Left to itself, a window works out its arguments first and shuffles them along with the rows.
        if can_reuse_shuffle(df, partition):
            tasks = estimate_sort_partitions(df.sparkSession, num_rows)
            df = (
                df.repartition(tasks, *partition)
                if tasks
                else df.repartition(*partition)
            )
        # The narrower windows come second, so that they reuse the partitioning of the first.
        return df.withColumns(
            {
                "_count": _count_before(window()),
                **{
                    name: _sum_before(value, window())
                    for name, value in self._summed.items()
                },
                **{
                    name: _latest_before(value, window())
                    for name, value in self._latest.items()
                },
            }
        ).withColumns(
            {
                name: _count_before(window(value))
                for name, value in self._matched.items()
            }
        )

    def _slice_id(self, *narrowing: Column) -> Column:
        """A struct, so that nulls match each other in a join."""
        parts = [F.lit(0), *map(F.col, self._keys), *narrowing]
        key = F.struct(
            *(part.alias(f"part_{number}") for number, part in enumerate(parts))
        )
        return F.struct(key.alias("key"), F.col("_slice").alias("number"))

    def _add_earlier_slices(self, rows: DataFrame, large: DataFrame) -> DataFrame:
        """Corrects the counts, sums and previous values within a slice by the slices before it."""
        added = ["_count", *self._summed]
        place = F.struct(*self._order)
        totals = large.groupBy(self._slice_id().alias("_slice_id")).agg(
            F.count("*").alias("_count"),
            *(F.sum(value).alias(name) for name, value in self._summed.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), place)).alias(name)
                for name, value in self._latest.items()
            ),
        )
        before = F.struct(
            *(_sum_before(F.col(name), _slice_window()).alias(name) for name in added),
            *(
                _latest_before(F.col(name), _slice_window()).alias(name)
                for name in self._latest
            ),
        )
        # Each cut borders two slices, so the broadcast holds at most 2 * MAX_CUTS rows.
        carried = F.broadcast(totals.select("_slice_id", before.alias("_earlier")))

        earlier = F.col("_earlier")
        corrected = {
            **{
                name: F.col(name) + F.coalesce(earlier[name], F.lit(0))
                for name in added
            },
            **{name: F.coalesce(name, earlier[name]) for name in self._latest},
        }
        joined = rows.join(carried, self._slice_id() == F.col("_slice_id"), "left")
        return joined.withColumns(corrected).drop("_slice_id", "_earlier")

    def _add_earlier_matches(
        self, rows: DataFrame, large: DataFrame, name: str
    ) -> DataFrame:
        """The same for one ``count_equal``. It takes a row per slice and value, so its size is measured."""
        slice_id = self._slice_id(self._matched[name])
        totals = large.groupBy(slice_id.alias("_slice_id")).count()
        before = _sum_before(F.col("count"), _slice_window())
        carried = materialize(
            totals.select("_slice_id", before.alias("_earlier")), "earlier-matches"
        )
        if is_small(carried):
            carried = F.broadcast(carried)
        joined = rows.join(carried, slice_id == F.col("_slice_id"), "left")
        return joined.withColumn(
            name, F.col(name) + F.coalesce("_earlier", F.lit(0))
        ).drop("_slice_id", "_earlier")


def _wrap_in_struct(value: Column) -> Column:
    """Tells a row whose value is null from a row that does not count."""
    return F.struct(value.alias("value"))


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_slice_id.key").orderBy("_slice_id.number")


def _count_before(window: WindowSpec) -> Column:
    return F.row_number().over(window).cast("long") - 1


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _latest_before(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, order: ColumnNames, name: str, keys: ColumnNames = (), start: int = 0
) -> DataFrame:
    """Numbers the rows in ``order`` without gaps, over the whole table or within ``keys``."""
    past = HistoryWindow(df, keys, order)
    return past.attach({name: past.count() + start})
