"""Remove passages that already occur in an earlier document, using recompression (Jeż, 2015).

Each round of recompression replaces every run of one symbol, and then every pair of a left and a right symbol,
with a new symbol. A symbol's id is a hash of what it replaces and determines whether it is left or right, so
all tasks assign the same ids and no round needs a shuffle. Identical passages compress to the same symbols
except near their boundaries, and each symbol tracks its context: the range of words that it depends on.

A window's anchor is the longest symbol whose context lies within the window. Anchors shared by several
documents identify candidate duplicates, and each window around them is verified by a 128-bit hash of its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.arrays import (
    hash_combine,
    ngram_hashes,
    mix,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.corpus import batch_udf, prepare_for_udf
from ledgerloom.llm.excerpts import (
    SPANS,
    Columns,
    split_into_excerpts,
    remove_spans,
    flatten_spans,
    select_keyed_texts,
    merge_span_lists,
    find_duplicate_excerpts,
    with_texts,
)
from ledgerloom.llm.strings import Strings, Words, struct_array

# Shorter symbols are extended to this many words, so that common phrases do not cause false anchor matches.
_ANCHOR_WORDS = 6
_OUT_OF_REACH = 1 << 40


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, output: str = "deduplicated"
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. ``output`` has the remaining ``text``
    with its original spacing, ``n_words``, ``n_removed``, and the removed ``spans`` as zero-based word positions.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, so duplicate
    rows get the same result. Rows with a null id are ordered last.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = prepare_for_udf(select_keyed_texts(docs))
    duplicates, candidates = find_duplicate_excerpts(
        texts, partial(_extract_excerpts, window), within_documents=False
    )
    candidate_texts = with_texts(candidates.drop("anchor"), docs)
    verified, _ = find_duplicate_excerpts(
        candidate_texts, partial(_expand_to_windows, window), within_documents=False
    )
    remove_udf = batch_udf(
        _remove_words,
        f"struct<text: string, n_words: long, n_removed: long, spans: {SPANS}>",
    )
    return remove_spans(docs, duplicates.unionByName(verified), remove_udf, output)


@dataclass(frozen=True)
class Symbols:
    """Symbol ids (``names``), with half-open ranges for the words each symbol covers and the context it depends on."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    decided_from: np.ndarray
    decided_to: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> Symbols:
        starts = np.arange(len(hashes))
        return cls(hashes, starts, starts + 1, starts, starts + 1)

    def select(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in vars(self).values()))

    def compress_runs(self) -> tuple[Symbols, np.ndarray]:
        """Merge each maximal run, adding both neighbours to its context. Also return a mask of the new symbols."""
        run_starts, run_lengths = find_runs(self.names)
        ids = self.names[run_starts]
        is_new = run_lengths > 1
        ids[is_new] = hash_combine(ids[is_new], run_lengths[is_new])
        return self._merged(ids, run_starts, run_starts + run_lengths - 1, 1, 1), is_new

    def compress_pairs(self, round_number: int) -> tuple[Symbols, np.ndarray]:
        """Merge each adjacent left-right pair. An unpaired symbol's context extends to one neighbour."""
        is_right = hash_combine(self.names, np.array([round_number])) >= 1 << 63
        is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)[: len(is_right)]
        first = np.flatnonzero(~np.roll(is_pair_start, 1))
        ids = self.names[first]
        is_new = is_pair_start[first]
        is_right = is_right[first]
        ids[is_new] = hash_combine(ids[is_new], self.names[first[is_new] + 1])
        return (
            self._merged(ids, first, first + is_new, is_right, ~is_right & ~is_new),
            is_new,
        )

    def _merged(
        self,
        ids: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        before: np.ndarray | int,
        after: np.ndarray | int,
    ) -> Symbols:
        context_starts = np.append(self.decided_from, -_OUT_OF_REACH)[first - before]
        context_ends = np.append(self.decided_to, _OUT_OF_REACH)[last + after]
        return Symbols(
            ids, self.starts[first], self.ends[last], context_starts, context_ends
        )


def recompress(hashes: np.ndarray, max_context: int) -> Symbols:
    """Run recompression and return the symbols from all levels whose context is at most ``max_context`` words."""
    level = Symbols.of_words(hashes)
    levels, round_number = [level], 0
    while np.any(level.decided_to - level.decided_from < max_context):
        round_number += 1
        for compress in (
            Symbols.compress_runs,
            partial(Symbols.compress_pairs, round_number=round_number),
        ):
            level, is_new = compress(level)
            levels.append(
                level.select(
                    np.flatnonzero(
                        is_new & (level.decided_to - level.decided_from <= max_context)
                    )
                )
            )
    return Symbols(
        *map(np.concatenate, zip(*(vars(symbols).values() for symbols in levels)))
    )


def window_anchors(
    hashes: np.ndarray, window: int, ngrams: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return each window's anchor: the longest symbol whose context fits in it, with ties broken by id, then position.

    Contexts are limited to two thirds of a window, so that one symbol can anchor several consecutive windows.
    """
    symbols = recompress(hashes, 2 * window // 3)
    context_ends = np.maximum(symbols.decided_to, symbols.starts + ngram_size)
    context_widths = np.where(
        context_ends <= len(hashes), context_ends - symbols.decided_from, 0
    )
    lengths = np.minimum(symbols.ends - symbols.starts, 255).astype(np.uint64)
    priority = (
        lengths << 56
        | symbols.names >> 40 << 32
        | np.arange(len(lengths), dtype=np.uint64)
    )

    max_priority = np.zeros(len(ngrams), np.uint64)
    for width in range(ngram_size, window + 1):
        if width > ngram_size:
            max_priority = np.maximum(max_priority[:-1], max_priority[1:])
        symbol_idx = np.flatnonzero(context_widths == width)
        np.maximum.at(
            max_priority, symbols.decided_from[symbol_idx], priority[symbol_idx]
        )
    run_starts, run_lengths = find_runs(max_priority)
    anchor_idx = max_priority[run_starts].astype(np.uint32)
    return np.repeat(
        hash_combine(symbols.names[anchor_idx], ngrams[symbols.starts[anchor_idx]]),
        run_lengths,
    )


def _extract_excerpts(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words.of(Strings.of(batch["text"]))
    n = min(_ANCHOR_WORDS, window)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, n)
    excerpts = split_into_excerpts(
        window_anchors(hashes, window, ngrams, n), words.offsets, window, ngrams, n
    )
    relative_bounds = {
        bound: excerpts[bound] - words.offsets[excerpts["owner"]]
        for bound in ("start", "end")
    }
    return (
        excerpts
        | relative_bounds
        | {"contested": np.zeros(len(excerpts["owner"]), bool)}
    )


def _expand_to_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Expand the given excerpts into one excerpt per window, each with two independent hashes of all its words."""
    words = Words.of(Strings.of(batch["text"]))
    text_idx, starts, ends = flatten_spans(batch["spans"], words.offsets)
    counts = ends - starts - window + 1
    hashes = words.hashes()
    text_idx = np.repeat(text_idx, counts)
    starts = concat_ranges(starts, counts)
    return {
        "owner": text_idx,
        "start": starts - words.offsets[text_idx],
        "end": starts - words.offsets[text_idx] + window,
        "anchor": ngram_hashes(hashes, window)[starts],
        "fingerprint": ngram_hashes(mix(hashes), window)[starts],
        "contested": np.zeros(len(text_idx), bool),
    }


def _remove_words(column: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in ``spans``, along with their trailing whitespace."""
    texts = Strings.of(column)
    words = Words.of(texts)
    spans = merge_span_lists(spans, words.offsets)
    text_idx, starts, ends = flatten_spans(spans, words.offsets)
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.offsets[text_idx + 1]
    )
    remaining_texts = (
        texts.without(text_idx, words.starts[starts], byte_ends)
        .to_arrow()
        .view(pa.large_string())
    )
    n_removed = np.bincount(text_idx, ends - starts, len(texts))
    return struct_array(
        text=remaining_texts, n_words=words.counts, n_removed=n_removed, spans=spans
    )
