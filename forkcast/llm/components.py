"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), using only the DataFrame API."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.frames import checkpoint_and_cleanup
from forkcast.operators.joins import fits_broadcast, lookup_join, estimate_row_bytes
from forkcast.scratch import materialize_with_cleanup

BYTES_PER_TASK = 32 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node in a two-column edge list.

    The component id is the id of one of its nodes. Edge direction, self-loops, duplicate edges and edges with a
    null endpoint are ignored. Each iteration relabels every node with a neighbour's id and drops the resulting
    self-loops, so the graph shrinks geometrically regardless of its diameter. A node's neighbours are never
    collected into a single task.
    """
    return materialize_with_cleanup(
        edges_df.sparkSession,
        "components",
        lambda: _contract_graph(edges_df.toDF("a", "b")),
    )


def _contract_graph(input_df: DataFrame) -> DataFrame:
    edges_df = checkpoint_and_cleanup(_normalize_edges(input_df), "links")
    mappings: list[_Renaming] = []
    while size_bytes := edges_df.agg(F.sum(estimate_row_bytes(edges_df))).first()[0]:
        num_tasks = math.ceil(size_bytes / BYTES_PER_TASK)
        leaders_df = checkpoint_and_cleanup(
            _select_leaders(edges_df, len(mappings)).coalesce(num_tasks), "leaders"
        )
        # There are at most twice as many nodes as edges, which bounds the size of the leader table.
        mappings.append(
            _Renaming(leaders_df, fits_broadcast(edges_df.sparkSession, 2 * size_bytes))
        )
        edges_df = checkpoint_and_cleanup(
            _normalize_edges(
                mappings[-1].apply(mappings[-1].apply(edges_df, "a"), "b")
            ).coalesce(num_tasks),
            "links",
        )
    components_df = (
        reduce(_Renaming.after, reversed(mappings)).leaders if mappings else edges_df
    )
    return components_df.toDF("node", "component")


@dataclass(frozen=True)
class _Renaming:
    leaders: DataFrame
    is_small: bool

    def apply(self, df: DataFrame, node_col: str) -> DataFrame:
        lookup_df = self.leaders.toDF(node_col, "renamed")
        joined_df = (
            df.join(F.broadcast(lookup_df), node_col, "left")
            if self.is_small
            else lookup_join(df, lookup_df, node_col, df.columns)
        )
        return joined_df.withColumn(node_col, F.coalesce("renamed", node_col)).select(
            *df.columns
        )

    def after(self, previous: "_Renaming") -> "_Renaming":
        composed_df = self.apply(previous.leaders, "leader")
        return _Renaming(
            (
                composed_df
                if previous.is_small
                else checkpoint_and_cleanup(composed_df, "leaders")
            ),
            previous.is_small,
        )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.where(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: its neighbour with the smallest hash, reseeded on every iteration.

    On even iterations a node may select itself, which contracts pairs. On odd iterations it may not, which
    contracts an entire star.
    """

    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    directed_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    candidate = (
        build_sort_key("other")
        if iteration % 2
        else F.least(build_sort_key("node"), build_sort_key("other"))
    )
    return (
        edges_df.select(F.inline(F.array(*directed_edges)))
        .groupBy("node")
        .agg(F.min(candidate)["node"].alias("leader"))
    )
