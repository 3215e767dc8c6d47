"""Byte-level BPE tokenizer backed by a SentencePiece model built directly from a rank file.

SentencePiece merges characters, highest score first. Mapping each byte to a unique character and scoring each token
by its negative rank makes this equivalent to merging bytes, lowest rank first. No training is required.
"""

from __future__ import annotations

import base64
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import lengths_to_offsets
from ledgerloom.llm.corpus import BATCH_BYTES, batch_udf, prepare_for_udf, valid_text
from ledgerloom.llm.strings import (
    Strings,
    dictionary_encode,
    list_array,
    list_lengths,
    struct_array,
)

# Pre-tokenizer regex of the public 50k byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. SentencePiece treats nothing in this range as whitespace or a control character.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values from SentencePiece's ModelProto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


@dataclass(frozen=True)
class ByteBpe:
    """A serialised SentencePiece ``model`` whose piece ids equal the token ranks, plus the pre-tokenizer regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a file with one base64-encoded token and its rank per line.

        Ranks must be contiguous from 0, and the vocabulary must include all 256 single-byte tokens.
        """
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if set(tokens_by_rank) != set(range(len(lines))):
            raise ValueError(f"the ranks in {path} do not count from 0 without gaps")
        return cls(
            serialise_model([tokens_by_rank[rank] for rank in range(len(lines))]),
            pattern,
        )


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise rank-ordered ``tokens`` as a BPE ModelProto with normalisation disabled."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    pieces = [
        _encode_field(_PIECE_TEXT, _to_piece(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>")
        + _encode_field(_PIECE_TYPE, _UNKNOWN_PIECE)
    )
    disabled_options = (
        _ADD_DUMMY_PREFIX,
        _REMOVE_EXTRA_WHITESPACES,
        _ESCAPE_WHITESPACES,
    )
    normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(option, 0) for option in disabled_options
    )
    return (
        b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_field(_MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE_MODEL))
        + _encode_field(_MODEL_NORMALIZER, normalizer)
    )


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each full text.

    Null and empty texts produce no tokens, and special tokens are treated as plain text.
    Rows are encoded independently, so duplicate rows and null ids need no special handling.
    """
    encode_udf = batch_udf(_BpeCodec(tokenizer).encode, "array<int>")
    return prepare_for_udf(docs).withColumn(output, encode_udf(valid_text()))


def decode_tokens(
    df: DataFrame,
    tokenizer: ByteBpe,
    ids_col: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the bytes decoded from ``ids_col``. Null ids produce no bytes; unknown ids raise an error."""
    return df.withColumn(
        output,
        batch_udf(_BpeCodec(tokenizer).decode, "binary", BATCH_BYTES // 2)(
            F.col(ids_col)
        ),
    )


def round_trip_texts(
    docs: DataFrame, tokenizer: ByteBpe, output: str = "tokens"
) -> DataFrame:
    """Add each text's token ``ids`` and ``decoded`` bytes, using one UDF to avoid a second transfer to Python."""
    round_trip_udf = batch_udf(
        _BpeCodec(tokenizer).round_trip, "struct<ids: array<int>, decoded: binary>"
    )
    return prepare_for_udf(docs).withColumn(output, round_trip_udf(valid_text()))


class _BpeCodec:
    """Per-task BPE encoder and decoder with a pre-token cache."""

    _REMEMBERED_PRE_TOKENS = 500_000

    def __init__(self, tokenizer: ByteBpe):
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._tokenizer.model)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_CHARACTER_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokenize = regex.compile(self._tokenizer.pattern).findall
        pre_tokens = [
            pa.array(pre_tokenize(text), pa.string()) for text in texts.to_pylist()
        ]
        indices, distinct_pre_tokens = dictionary_encode(pa.concat_arrays(pre_tokens))
        ids = self._recall(distinct_pre_tokens).take(indices)
        return list_array(
            ids.offsets.to_numpy()[
                lengths_to_offsets([len(matches) for matches in pre_tokens])
            ],
            ids.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = Strings.of(self._token_bytes.take(ids.flatten()))
        return Strings(
            tokens.data, tokens.offsets[lengths_to_offsets(list_lengths(ids))]
        ).to_arrow()

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))

    def _recall(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of distinct pre-tokens, running BPE merges only on cache misses."""
        batch_indices = pc.fill_null(
            pc.index_in(self._known, pre_tokens), -1
        ).to_numpy()
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._merge(cache_misses)])
        if len(ids) <= self._REMEMBERED_PRE_TOKENS:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges. A pre-token in the vocabulary maps to its own id, even if no merge sequence produces it."""
        raw_bytes = pre_tokens.cast(pa.large_binary())
        pieces = [
            _to_piece(pre_token)
            for pre_token in raw_bytes.to_numpy(zero_copy_only=False)
        ]
        merged_ids = self._processor.encode(pieces, num_threads=1) if pieces else []
        exact_match_ids = pc.fill_null(
            pc.index_in(raw_bytes, self._token_bytes), -1
        ).to_numpy()
        for i in np.flatnonzero(exact_match_ids >= 0):
            merged_ids[i] = [exact_match_ids[i]]
        return pa.array(merged_ids, pa.list_(pa.int32()))


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
