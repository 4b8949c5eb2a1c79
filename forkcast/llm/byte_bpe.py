"""Byte-level BPE tokenizer that loads a rank file and runs on SentencePiece.

Byte-level BPE and SentencePiece both merge the adjacent pair with the lowest rank, breaking ties leftmost first.
The ranks can therefore be converted to a SentencePiece model without training: each byte maps to one character,
a token's score is its negated rank, and normalisation is disabled.
"""

import base64
import struct
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from forkcast.llm.frames import make_arrow_udf, map_texts, broadcast_per_worker
from forkcast.llm.texts import (
    WordCache,
    iter_batch_slices,
    byte_view,
    from_bytes,
    list_bounds,
)

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_CODEPOINT_OFFSET = 0x100
_BYTE_TO_CHAR = [chr(_CODEPOINT_OFFSET + byte) for byte in range(256)]
_CHAR_TO_BYTE = {_CODEPOINT_OFFSET + byte: byte for byte in range(256)}
_DECODE_BATCH_IDS = 1 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise the vocabulary as a SentencePiece ``ModelProto``, using each token's rank as its id."""
    if sorted(ranks.values()) != list(range(len(ranks))) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            "Ranks must run from 0 without gaps, and every byte must be a token."
        )
    # Field numbers and enum values from sentencepiece_model.proto.
    pieces, trainer_spec, normalizer_spec = 1, 2, 3
    piece, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    tokens = sorted(ranks, key=ranks.get)
    entries = [
        _encode_message({piece: _bytes_to_chars(token), score: -float(rank)})
        for rank, token in enumerate(tokens)
    ]
    entries.append(_encode_message({piece: "<unk>", piece_type: unknown}))
    normalizer = _encode_message(
        {
            name: "identity",
            add_dummy_prefix: 0,
            remove_extra_whitespaces: 0,
            escape_whitespaces: 0,
        }
    )
    specs = _encode_message(
        {trainer_spec: _encode_message({model_type: bpe}), normalizer_spec: normalizer}
    )
    return b"".join(_encode_message({pieces: entry}) for entry in entries) + specs


def _encode_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode ``fields``, keyed by field number, in the protobuf wire format."""
    message = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            message += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            message += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            message += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


class _Codec:
    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._whole = {piece: [token_id] for token_id, piece in enumerate(pieces)}
        self._tokens = pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.binary(),
        )
        self._cache = WordCache(self._encode_words, capacity=1 << 19)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = byte_view(texts)
        # A space next to a visible ASCII character always starts a pre-token, and the text before it
        # can be pre-tokenized independently, so it is safe to split there.
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._cache.encode(
            from_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        parts_by_word = [self._split(word) for word in words]
        pre_tokens = [
            _bytes_to_chars(part.encode())
            for part in chain.from_iterable(parts_by_word)
        ]
        # A pre-token found in the vocabulary is encoded as one token, even if no sequence of merges produces it.
        encoded = map(
            self._whole.get,
            pre_tokens,
            self._processor.encode(pre_tokens, num_threads=1),
        )
        return [
            [token_id for _ in parts for token_id in next(encoded)]
            for parts in parts_by_word
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        decoded = []
        for batch_slice in iter_batch_slices(list_bounds(ids), _DECODE_BATCH_IDS):
            data, offsets = byte_view(
                self._tokens.take(ids[batch_slice].flatten()).fill_null(b"")
            )
            decoded.append(
                from_bytes(data, offsets[list_bounds(ids[batch_slice])], pa.binary())
            )
        return pa.concat_arrays(decoded)


class ByteBpe:
    """Column encoder and decoder that matches tiktoken with ``SPLIT_PATTERN`` and no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.model = serialise_model(ranks)

    def encode(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add an ``ids`` column with the token ids of each full text.

        Null and empty texts yield an empty array. Rows are processed independently.
        """
        get_codec = broadcast_per_worker(docs_df.sparkSession, self.model, _Codec)
        return docs_df.withColumn(
            "ids",
            map_texts(lambda texts: get_codec().encode(texts), text_col, "array<int>"),
        )

    def decode(self, encoded_df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a ``decoded`` column with the decoded bytes.

        Null arrays and null ids decode to empty bytes. An out-of-vocabulary id raises an error.
        """
        get_codec = broadcast_per_worker(encoded_df.sparkSession, self.model, _Codec)

        def decode(ids: pa.Array) -> pa.Array:
            return get_codec().decode(ids)

        return encoded_df.withColumn(
            "decoded", make_arrow_udf(decode, "binary")(ids_col)
        )
