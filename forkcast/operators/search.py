"""Substring matching between texts and fragments, using only equi-joins.

Each fragment is indexed by its anchor: its longest prefix whose length is a power of two. Each position in
a text is joined to the anchors that start there, which gives the candidate substring lengths. Those
substrings are then joined to the full fragments. Both joins are many-to-one, so the cost grows with the
sizes of the two inputs, never with their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.joins import lookup_join
from forkcast.scratch import materialize


def _anchor_width(length: Column) -> Column:
    """Return the largest power of two that is at most ``length``."""
    return F.pow(F.lit(2), F.length(F.bin(length)) - 1).cast("int")


def find_substring_matches(
    fragments: DataFrame, texts: DataFrame, text: Column, id_col: str
) -> DataFrame:
    """Return the distinct (``fragment``, ``id_col``) pairs where the fragment is a literal substring of the text.

    The ``fragment`` values in ``fragments`` must be distinct and non-empty, and ``id_col`` must be unique in ``texts``.
    """
    length = F.length("fragment")
    width = F.col("width")
    anchors_df = materialize(
        fragments.withColumn("width", _anchor_width(length))
        .groupBy("width", F.xxhash64(F.left("fragment", width)).alias("anchor"))
        .agg(F.collect_set(length).alias("lengths")),
        "anchors",
    )
    # Widths are powers of two that fit in an int, so at most 31 values are collected.
    widths = anchors_df.agg(F.collect_set(width)).first()[0]

    positions_df = (
        texts.select(id_col, text.alias("text"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .where(width <= F.length("text"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.length("text") - width + 1))
        )
        .withColumn("ahead", F.substr("text", "start", 2 * width - 1))
        .select(
            id_col,
            "start",
            "width",
            "ahead",
            F.xxhash64(F.left("ahead", width)).alias("anchor"),
        )
    )
    candidates_df = (
        lookup_join(
            positions_df, anchors_df, ["width", "anchor"], [id_col, "start"], "inner"
        )
        .withColumn("length", F.explode("lengths"))
        .where(F.col("length") <= F.length("ahead"))
        .select(F.left("ahead", "length").alias("fragment"), id_col)
        .distinct()
    )
    return lookup_join(
        materialize(candidates_df, "cuts"),
        fragments.select("fragment"),
        "fragment",
        id_col,
        "left_semi",
    )
