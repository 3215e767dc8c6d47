"""Batches of texts and their words backed by a single byte array, avoiding a Python object per string."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm.arrays import covered, lengths_to_offsets, sequence_indices


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching a character class to 1, and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Strings:
    """A batch of byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Strings:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lower(self) -> Strings:
        """Lower-case ASCII letters only."""
        return Strings(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def mask(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``byte_class`` table."""
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def without(
        self, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Strings:
        """Remove sorted, disjoint spans of ``data``. ``text_idx`` gives the string that contains each span."""
        n_removed = np.bincount(text_idx, ends - starts, len(self)).astype(np.int64)
        return Strings(
            self.data[~covered(len(self.data), starts, ends)],
            lengths_to_offsets(self.lengths - n_removed),
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``j`` is ``texts.data[starts[j]:ends[j]]``; text ``i`` starts at word ``offsets[i]``."""

    texts: Strings
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, texts: Strings, word_bytes: bytes = NON_SPACE) -> Words:
        """Tokenize each text into maximal runs of ``word_bytes``."""
        is_word_byte = texts.mask(word_bytes)
        padded = np.concatenate([[False], is_word_byte, [False]])
        edges = np.flatnonzero(padded[1:] != padded[:-1])
        text_bounds = np.unique(texts.offsets)
        text_bounds = np.repeat(
            text_bounds[padded[text_bounds] & padded[text_bounds + 1]], 2
        )
        starts, ends = (
            np.insert(edges, np.searchsorted(edges, text_bounds), text_bounds)
            .reshape(-1, 2)
            .T.copy()
        )
        return cls(
            texts, starts, ends, np.searchsorted(starts, texts.offsets), is_word_byte
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        return sequence_indices(self.counts)

    def to_arrow(self) -> pa.LargeBinaryArray:
        return Strings(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the batch's vocabulary."""
        return dictionary_encode(self.to_arrow())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        ids, vocabulary = self.encode()
        unique_words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[ids]


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty lists."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)


def struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
