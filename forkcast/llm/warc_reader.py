"""Splittable reader for WARC archives of any size, either uncompressed or gzipped per record.

A task that starts mid-archive cannot distinguish a record header from payload text that looks like one. Each task
therefore lists the *candidate* records in its split, along with the offset where each one's successor would start.
The real records are those reachable from offset 0, and are found by pointer jumping: first within each split, to get
the offset where each candidate's chain exits the split, and then across splits, in a logarithmic number of joins.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forkcast.llm.frames import checkpoint_and_cleanup
from forkcast.session import get_parallelism, register_pickle_by_value

BLANK_LINE = b"\r\n\r\n"
_MAGIC, _GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
_INFLATE_BYTES = 1 << 14
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n){1,1000})\r\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)

_CANDIDATE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the archives at ``path`` into one ``(file, offset, headers, http_headers, payload)`` row per record.

    Header names are lowercased. The payload is the HTTP body, or the entire content block for non-HTTP records.
    Empty files and directories produce no rows. An archive with a broken record chain, or one gzipped as a single
    stream, raises an error that reports the offset. Tasks read byte ranges through PyArrow, so the files must be
    accessible to it.
    """
    files = checkpoint_and_cleanup(
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("path").alias("file"), "length"),
        "archives",
    )
    start_offsets = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
        )
    )
    splits = files.where(F.col("length") > 0).select(
        "file", start_offsets.alias("offset")
    )
    candidates = checkpoint_and_cleanup(
        _map_splits(splits, split_bytes, _find_candidates, _CANDIDATE_SCHEMA),
        "candidates",
    )
    max_hops = ((files.agg(F.max("length")).first()[0] or 1) - 1) // split_bytes
    entry_offsets = _find_split_entry_offsets(
        splits.where(F.col("offset") == 0), candidates, max_hops
    )
    return _map_splits(entry_offsets, split_bytes, _read_records, _RECORD_SCHEMA)


def _find_split_entry_offsets(
    origins: DataFrame, candidates: DataFrame, max_hops: int
) -> DataFrame:
    """Return the ``(file, offset)`` where the record chain from each origin enters each split."""
    join_keys = ["file", "offset"]
    exits = candidates.select("file", F.col("exit").alias("offset"))
    # From here on, only candidates where some chain enters a split are relevant.
    jumps = candidates.join(
        origins.union(exits).distinct(), join_keys, "left_semi"
    ).select(*join_keys, "exit")
    reachable = origins
    for _ in range(max_hops.bit_length()):
        jumps = checkpoint_and_cleanup(jumps.where(F.col("exit").isNotNull()), "jumps")
        reachable = checkpoint_and_cleanup(
            reachable.union(reachable.join(jumps, join_keys).select("file", "exit")),
            "reached",
        )
        doubled_jumps = jumps.toDF("file", "offset", "via").join(
            jumps.toDF("file", "via", "exit"), ["file", "via"]
        )
        jumps = doubled_jumps.select(*join_keys, "exit")
    return reachable


class _Split:
    """Buffered byte range of an archive from ``start`` to ``end``, extended past the split boundary on demand."""

    magic = _MAGIC

    def __init__(self, archive: pa.NativeFile, file: str, start: int, end: int):
        self._archive, self.size = archive, archive.size()
        self.file, self.start, self.end = file, start, min(end, self.size)
        self.data, self._last_blank_line = b"", -1
        self.read_to(self.end + len(_MAGIC))

    def read_to(self, offset: int) -> bool:
        """Extend the buffer up to ``offset`` and return whether any bytes were read."""
        buffer_end = self.start + len(self.data)
        bytes_to_read = min(offset, self.size) - buffer_end
        if bytes_to_read > 0:
            self.data += self._archive.read_at(bytes_to_read, buffer_end)
            self._last_blank_line = self.data.rfind(BLANK_LINE)
        return bytes_to_read > 0

    def successor_of(self, offset: int) -> int | None:
        """Return the expected offset of the next record, or None if no valid header starts at ``offset``."""
        pos = offset - self.start
        while self._last_blank_line < pos and self.read_to(
            offset + 2 * (len(self.data) - pos) + 4096
        ):
            continue
        frame = _parse_record_frame(self.data, pos)
        return frame and self.start + frame[2] + len(BLANK_LINE)

    def record_at(self, offset: int) -> tuple[bytes, int]:
        """Return the record at ``offset``, sized by its header, and its end offset. The bytes are empty if absent."""
        successor = self.successor_of(offset) or offset
        self.read_to(successor)
        return self.data[offset - self.start : successor - self.start], successor


class _GzipSplit(_Split):
    """Split with one gzip member per record. Incompressible payloads are stored verbatim and may contain members."""

    magic = _GZIP_MAGIC

    def successor_of(self, offset: int) -> int | None:
        record, successor = self.record_at(offset)
        return successor if record else None

    def record_at(self, offset: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = bytearray()
        frame = None
        pos = offset - self.start
        while not decompressor.eof:
            if pos == len(self.data) and not self.read_to(
                2 * (self.start + pos) - offset + _INFLATE_BYTES
            ):
                return b"", offset
            chunk = self.data[pos : pos + _INFLATE_BYTES]
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return b"", offset
            pos += len(chunk) - len(decompressor.unused_data)
            frame = frame or _parse_record_frame(record, 0)
            # Stop decompressing as soon as the member cannot be exactly one WARC record.
            if (
                not _MAGIC.startswith(record[: len(_MAGIC)])
                or frame
                and len(record) > frame[2] + len(BLANK_LINE)
            ):
                return b"", offset
        return bytes(record), self.start + pos


def _parse_record_frame(
    data: bytes | bytearray, pos: int
) -> tuple[bytes, int, int] | None:
    """Return ``(header lines, block start, block end)``, or None if no valid header starts at ``pos``."""
    header_match = _HEADER.match(data, pos)
    length_match = header_match and _CONTENT_LENGTH.search(header_match[1])
    return length_match and (
        header_match[1],
        header_match.end(),
        header_match.end() + int(length_match[1]),
    )


def _map_splits(
    start_offsets: DataFrame,
    split_bytes: int,
    read_split: Callable[[_Split], dict],
    schema: pa.Schema,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(
                batch["file"].to_pylist(), batch["offset"].to_pylist()
            ):
                filesystem, path = FileSystem.from_uri(
                    quote(re.sub("^s3[an]:", "s3:", file), safe="/:@")
                )
                with filesystem.open_input_file(path) as archive:
                    split_cls = (
                        _GzipSplit
                        if archive.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
                        else _Split
                    )
                    columns = read_split(
                        split_cls(
                            archive,
                            file,
                            start,
                            (start // split_bytes + 1) * split_bytes,
                        )
                    )
                yield pa.record_batch(
                    {"file": [file] * len(columns["offset"]), **columns}, schema
                )

    register_pickle_by_value()
    repartitioned = start_offsets.repartition(
        get_parallelism(start_offsets.sparkSession), "file", "offset"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def _find_candidates(split: _Split) -> dict:
    candidates = []
    for magic_match in re.finditer(re.escape(split.magic), split.data):
        offset = split.start + magic_match.start()
        if offset < split.end and (successor := split.successor_of(offset)):
            candidates.append((offset, successor))
    offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T

    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_idx = last_idx[last_idx]
    exits = successors[last_idx]
    is_terminal = (exits < split.end) | (exits >= split.size)
    return {
        "offset": offsets,
        "successor": successors,
        "exit": pa.array(exits, mask=is_terminal),
    }


def _read_records(split: _Split) -> dict:
    columns: dict[str, list] = {name: [] for name in _RECORD_SCHEMA.names[1:]}
    offset = split.start
    while offset < split.end:
        record, successor = split.record_at(offset)
        header, start, end = _parse_record_frame(record, 0) or (None, 0, 0)
        if header is None or record[end:] != BLANK_LINE:
            raise ValueError(f"{split.file} has no whole record at offset {offset}.")
        headers = _fields(header)
        payload = record[start:end]
        http_headers = None
        if headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(BLANK_LINE)
            http_headers = _fields(http_head.partition(b"\r\n")[2])
        for column, value in zip(
            columns.values(), (offset, headers, http_headers, payload)
        ):
            column.append(value)
        offset = successor
    return columns


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n") if line)
    return {name.lower(): value.strip(" \t") for name, _, value in lines}
