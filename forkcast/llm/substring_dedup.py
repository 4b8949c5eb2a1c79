"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus (Lee et al., 2022).

An index of the whole corpus does not fit on one machine, so the windows are first partitioned by content:

1. Each run of windows is assigned an anchor. If an anchor occurs once, its windows are unique.
2. The other runs are extracted as *fragments*. Identical fragments are combined and counted before the shuffle.
3. Fragments of a skewed anchor are split again using longer anchors. The longest is the window itself, so every
   group ends up bounded in size.
4. In each bucket of anchors, the Burrows-Wheeler transforms of its shards are merged. Windows inside a repeated
   interval, or in a fragment that occurs more than once, are duplicates. The rest are unique.

Only unique windows are joined back to their documents. Each belongs to a single document, so no step has to list
the occurrences of a common passage. Hashes are used only for partitioning; matches compare the actual bytes.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.anchors import (
    Ranges,
    iter_anchor_runs,
    complement_ranges,
    extract_substrings,
)
from forkcast.llm.bwt import find_repeated_starts
from forkcast.llm.frames import (
    ROW_COL,
    make_arrow_udf,
    configure_python_tasks,
    checkpoint_and_cleanup,
    unwrap,
    non_null_utf8,
    wrap,
)
from forkcast.llm.texts import (
    as_lists,
    as_numpy,
    byte_view,
    changes,
    from_bytes,
    list_bounds,
    parent_indices_and_positions,
    parent_indices,
)
from forkcast.operators.joins import lookup_join
from forkcast.scratch import materialize_with_cleanup

FRAGMENTS_PER_BUCKET = 2000
# Documents are keyed by id and text hash, so ids may be duplicated or null.
_DOC_KEY_COLUMNS = ("id", "digest")


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 2048,
) -> DataFrame:
    """Add ``n_bytes``, the removed ``spans``, their total size ``n_removed``, and the remaining bytes as ``kept``.

    A byte is removed if it lies in a sequence of ``window`` UTF-8 bytes that also occurs elsewhere, in the same
    document or another. All occurrences are removed, including overlapping ones. Matches never cross document
    boundaries and are evaluated on the original input. ``spans`` are the maximal ranges ``[start, end)`` of removed
    bytes. They may split a multi-byte character; ``text_without_spans`` handles that. ``max_group`` limits the
    fragments per anchor in a task and does not affect the result.

    A null text is treated as empty, and a text shorter than the window is kept in full. Ids are integers and may be
    null or duplicated; a repeated row counts as a duplicate like any other. Empty input gives an empty result.
    """
    if not 1 <= window <= 10_000:
        raise ValueError("The window must be 1 to 10,000 bytes.")
    text = non_null_utf8(text_col).cast("binary")
    doc_key = {
        "id": F.coalesce(F.col(id_col).cast("long"), F.lit(-1)),
        "digest": F.xxhash64(text_col),
    }
    texts = docs.select(
        *(column.alias(name) for name, column in doc_key.items()), text.alias("bytes")
    )
    unique_windows = materialize_with_cleanup(
        docs.sparkSession,
        "unique-windows",
        lambda: _find_unique_windows(texts, window, max_group),
    )

    def remove_spans(texts: pa.Array, unique_runs: pa.Array) -> pa.Array:
        return _remove_duplicate_spans(texts, unique_runs, window)

    result_schema = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    wrapped_text = non_null_utf8(f"{ROW_COL}.{text_col}").cast("binary")
    joined = wrap(docs, **doc_key).join(unique_windows, list(_DOC_KEY_COLUMNS), "left")
    deduplicated = joined.withColumn(
        "result", make_arrow_udf(remove_spans, result_schema)(wrapped_text, "unique")
    )
    return unwrap(
        deduplicated,
        **{
            name: F.col("result")[name]
            for name in deduplicated.schema["result"].dataType.names
        },
    )


def text_without_spans(text: Column, spans: Column) -> Column:
    """Return the text with ``spans`` removed, dropping any multi-byte characters that they split."""
    data = F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary")

    def decode_range(start: Column, end: Column) -> Column:
        chunk = F.substring(
            data, start.cast("int") + 1, (end - start).cast("int")
        ).cast("string")
        return F.when(F.is_valid_utf8(chunk), chunk).otherwise(
            F.btrim(F.make_valid_utf8(chunk), F.lit("�"))
        )

    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.array_join(F.zip_with(starts, ends, decode_range), "")
    )


def _find_unique_windows(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the start-offset ranges of each document's ``unique`` windows, omitting documents that have none."""
    first_length, *longer_lengths = _anchor_lengths(window)
    full_texts = texts.withColumns({"start": F.lit(0), "copies": F.lit(1).cast("long")})
    runs = _aggregate_runs(
        _split_into_runs(full_texts, window, first_length, with_bytes=False), "anchor"
    )
    singleton_runs = checkpoint_and_cleanup(
        _group_runs_by_document(runs.where(F.col("copies") == 1)), "lone-anchors"
    )

    texts_with_runs = full_texts.join(singleton_runs, list(_DOC_KEY_COLUMNS), "left")
    fragments = checkpoint_and_cleanup(
        _aggregate_runs(
            _split_into_runs(texts_with_runs, window, first_length), "anchor", "bytes"
        ),
        "fragments",
    )
    bounded_fragments = []
    num_fragments = fragments.count()
    for anchor_length in longer_lengths:
        skewed_anchors = checkpoint_and_cleanup(
            fragments.groupBy("anchor")
            .count()
            .where(F.col("count") > max_group)
            .drop("count"),
            "crowded",
        )
        if skewed_anchors.isEmpty():
            break
        bounded_fragments.append(
            lookup_join(
                fragments,
                skewed_anchors,
                "anchor",
                [*_DOC_KEY_COLUMNS, "start"],
                "left_anti",
            )
        )
        skewed_fragments = lookup_join(
            fragments,
            skewed_anchors,
            "anchor",
            [*_DOC_KEY_COLUMNS, "start"],
            "left_semi",
        )
        fragments = checkpoint_and_cleanup(
            _aggregate_runs(
                _split_into_runs(skewed_fragments, window, anchor_length),
                "anchor",
                "bytes",
            ),
            "fragments",
        )
        num_fragments += fragments.count()

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _find_unique_in_bucket(bucket, window)

    bucket = F.pmod(
        F.xxhash64("anchor"),
        F.lit(max(1, math.ceil(num_fragments / FRAGMENTS_PER_BUCKET))),
    )
    buckets = (
        reduce(DataFrame.unionByName, bounded_fragments, fragments)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    merged_runs = _group_runs_by_document(
        buckets.applyInArrow(merge_bucket, "id long, digest long, start long, end long")
    )
    return (
        singleton_runs.union(merged_runs)
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(F.flatten(F.collect_list("unique")).alias("unique"))
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return anchor lengths from a quarter of the window to its full size, dividing the gap by four at each step."""
    gaps = [3 * window // 4]
    while gaps[-1]:
        gaps.append(gaps[-1] // 4)
    return [window - gap for gap in gaps]


def _split_into_runs(
    texts: DataFrame, window: int, anchor_length: int, with_bytes: bool = True
) -> DataFrame:
    """Split documents or fragments into runs by anchor, skipping windows already known to be ``unique``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch["start"].to_numpy()
            candidate_starts = _non_unique_starts(
                batch["bytes"], batch["unique"], window
            )
            for runs, anchors in iter_anchor_runs(
                batch["bytes"], candidate_starts, window, anchor_length
            ):
                columns = {
                    name: batch[name].take(runs.row)
                    for name in (*_DOC_KEY_COLUMNS, "copies")
                }
                for name, offset in (("start", runs.start), ("end", runs.end)):
                    columns[name] = (offsets[runs.row] + offset).astype(np.int32)
                columns["anchor"] = anchors
                if with_bytes:
                    columns["bytes"] = extract_substrings(
                        batch["bytes"], runs, window - 1
                    )
                yield pa.record_batch(columns)

    configure_python_tasks(texts.sparkSession)
    if "unique" not in texts.columns:
        texts = texts.withColumn("unique", F.lit(None).cast("array<long>"))
    schema = "id long, digest long, copies long, start int, end int, anchor long"
    return texts.mapInArrow(
        split_batches, f"{schema}, bytes binary" if with_bytes else schema
    )


def _aggregate_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with its total ``copies``. The document key and offsets are valid only if that is 1."""
    location_aggs = (
        F.min(name).alias(name) for name in (*_DOC_KEY_COLUMNS, "start", "end")
    )
    return runs.groupBy(*keys).agg(F.sum("copies").alias("copies"), *location_aggs)


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    packed = (
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("end") - F.col("start")
    )
    packed_runs = runs.select(*_DOC_KEY_COLUMNS, packed.alias("run")).repartition(
        *_DOC_KEY_COLUMNS
    )
    return packed_runs.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_list("run").alias("unique")
    )


def _non_unique_starts(texts: pa.Array, unique_runs: pa.Array, window: int) -> Ranges:
    """Return the ranges of window start offsets in each text that its packed ``unique_runs`` do not cover."""
    packed = as_numpy(unique_runs.flatten())
    runs = Ranges(
        parent_indices(list_bounds(unique_runs)),
        packed >> 32,
        (packed >> 32) + (packed & 0xFFFFFFFF),
    )
    return complement_ranges(
        runs, np.maximum(np.diff(byte_view(texts)[1]) - window + 1, 0)
    )


def _find_unique_in_bucket(bucket: pa.Table, window: int) -> pa.Table:
    anchors = bucket["anchor"].to_numpy()
    # Skip anchors whose fragments are all duplicated, since they cannot contain a unique window.
    bucket = bucket.filter(
        np.isin(anchors, anchors[bucket["copies"].to_numpy() == 1])
    ).sort_by("anchor")
    data, bounds = byte_view(bucket["bytes"].combine_chunks())
    is_repeated = (
        find_repeated_starts(data, bounds, window) if len(bucket) else np.zeros(0, bool)
    )

    row, offset = parent_indices_and_positions(
        (np.diff(bounds) - window + 1) * (bucket["copies"].to_numpy() == 1)
    )
    is_unique = ~is_repeated[bounds[row] + offset]
    row, offset = row[is_unique], offset[is_unique]
    run_starts = np.flatnonzero(changes(row) | changes(offset - np.arange(len(offset))))
    start = bucket["start"].to_numpy()[row[run_starts]] + offset[run_starts]
    doc_keys = {name: bucket[name].take(row[run_starts]) for name in _DOC_KEY_COLUMNS}
    return pa.table(
        {
            **doc_keys,
            "start": start,
            "end": start + np.diff(run_starts, append=len(row)),
        }
    )


def _remove_duplicate_spans(
    texts: pa.Array, unique_runs: pa.Array, window: int
) -> pa.StructArray:
    sizes = np.diff(byte_view(texts)[1])
    row_bounds = np.arange(len(texts) + 1)
    duplicate_starts = _non_unique_starts(texts, unique_runs, window)
    kept_ranges = complement_ranges(
        duplicate_starts._replace(end=duplicate_starts.end + window - 1), sizes
    )
    removed_ranges = complement_ranges(kept_ranges, sizes)
    data, substring_bounds = byte_view(extract_substrings(texts, kept_ranges))
    kept_bounds = substring_bounds[np.searchsorted(kept_ranges.row, row_bounds)]
    spans = pa.StructArray.from_arrays(
        [removed_ranges.start, removed_ranges.end], ["start", "end"]
    )
    fields = {
        "n_bytes": sizes,
        "n_removed": sizes - np.diff(kept_bounds),
        "spans": as_lists(spans, np.searchsorted(removed_ranges.row, row_bounds)),
        "kept": from_bytes(data, kept_bounds, pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
