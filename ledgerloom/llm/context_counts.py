"""Compute exact counts of the nibbles that follow each context, for any number of contexts.

A context is a non-negative 64-bit key whose lowest four bits are zero. A cell is a (context, nibble) pair
packed into one key, with the nibble stored in those four bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    blocks,
    run_start_mask,
    gather,
    mix,
    sequence_indices,
    find_runs,
)
from ledgerloom.llm.corpus import map_batches
from ledgerloom.llm.key_index import KeyIndex, build_key_index
from ledgerloom.llm.strings import Strings

PAGES = "page long, size long, cells binary"
# Quantisation step for log odds, stored as a signed byte. The lowest bit flags a count of at least _ATTESTED_FROM.
ODDS_STEP = 0.1
_ATTESTED_FROM = 12
_PRIOR_COUNT = 0.2
_CELLS_COMBINED = 1 << 20
_CONTEXTS_AT_ONCE = 1 << 14
# Binary tree nodes (root = 1) reachable by a nibble: eight for a first bit of 0, then eight for a first bit of 1.
_HALVES = [1, 2, 4, 5, 8, 9, 10, 11, 1, 3, 6, 7, 12, 13, 14, 15]


@dataclass(frozen=True, eq=False)
class ContextTable(KeyIndex):
    """Lookup table of per-context ``odds``: the log odds of a 1 bit after each nibble prefix. Row 0 has even odds.

    Each row has two 8-byte halves, selected by the nibble's first bit, so a single int64 lookup covers a whole nibble.
    From the lowest byte, a half holds one entry for the first bit, one for the second, two for the third and four
    for the last.
    """

    odds: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> ContextTable:
        """Build a table of ``odds`` indexed by ``context``. Earlier entries take fewer probes to look up."""
        index = build_key_index(entries["context"].to_numpy())
        odds = np.append(
            np.zeros(16, np.uint8), Strings.of(entries["odds"].combine_chunks()).data
        )
        return cls(index.slots, index.keys, odds.view("<i8").reshape(-1, 2))

    def halves(self, rows: np.ndarray, first_bits: np.ndarray) -> np.ndarray:
        return gather(self.odds.ravel(), rows << 1 | first_bits)


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``(keys, counts)`` arrays by key, returning the distinct keys in ascending order and their totals."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    counts = counts.take(order)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), _run_totals(counts, run_starts)


def merge_unsorted_counts(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``merge_counts``, for unsorted keys. Packs each key and count into 64 bits for sorting if they fit."""
    count_bits = int(counts.max()).bit_length()
    if int(keys.max()).bit_length() + count_bits > 64:
        return merge_counts([(keys, counts)])
    packed = keys << count_bits
    packed |= counts
    packed.view(np.uint64).sort()
    keys = (packed.view(np.uint64) >> count_bits).view(np.int64)
    packed &= (1 << count_bits) - 1
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys.take(run_starts), _run_totals(packed, run_starts)


def _run_totals(counts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Sum each run. Faster than ``reduceat`` for short runs. Overwrites ``counts``."""
    prefix_sums = np.cumsum(counts, out=counts)
    return np.diff(
        prefix_sums.take(run_starts[1:] - 1), prepend=0, append=prefix_sums[-1:]
    )


def encode_count_pages(cells: np.ndarray, counts: np.ndarray, n_pages: int) -> dict:
    """Hash-partition sorted cells into compressed pages, so that all cells of a context go to the same ``page``.

    Cells are delta-encoded. The deltas and counts are then byte-shuffled (all first bytes, then all second bytes,
    and so on), which groups the zero bytes for better compression.
    """
    page_ids = ((mix((cells >> 4).view(np.uint64)) >> 32) * n_pages >> 32).astype(
        np.min_scalar_type(n_pages)
    )
    order = np.argsort(page_ids, kind="stable")
    page_starts, page_sizes = find_runs(gather(page_ids, order))
    cells, pairs = gather(cells, order), np.empty((len(cells), 2), np.int64)
    np.subtract(cells[1:], cells[:-1], out=pairs[1:, 0])
    pairs[:, 1] = gather(counts, order)
    pairs[page_starts, 0] = cells[page_starts]
    page_bytes = np.split(pairs.view(np.uint8), page_starts[1:])
    return {
        "page": page_ids[order[page_starts]],
        "size": page_sizes,
        "cells": [
            pa.compress(page.T.copy().ravel(), "zstd", asbytes=True)
            for page in page_bytes
        ],
    }


def map_page_totals(
    pages: DataFrame,
    func: Callable[[np.ndarray, np.ndarray], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Sum the counts by cell and map the cells and totals to batches with ``func``. Each call gets complete pages."""

    def process_partition(batches):
        for cells, totals in _merge_pages(batches):
            yield from func(cells, totals)

    return map_batches(
        pages.repartition("page").sortWithinPartitions("page"),
        process_partition,
        schema,
    )


def context_odds(pages: DataFrame) -> DataFrame:
    """Aggregate count pages into one row per ``context``, with its total count ``n`` and its ``odds``."""
    return map_page_totals(pages, _context_rows, "context long, n long, odds binary")


def split_by_frequency(
    contexts: DataFrame, limit: int
) -> tuple[ContextTable, DataFrame | None]:
    """Split contexts into a lookup table of frequent ones and a DataFrame of the rest (None if there are none).

    The table holds fewer than ``limit`` contexts, each strictly more frequent than any context left out.
    """
    histogram = (
        contexts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    )
    max_rare_count = int(
        histogram["n"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) >= limit]
        .max(initial=0)
    )
    is_rare = F.col("n") <= max_rare_count
    frequent_table = ContextTable.of(
        contexts.filter(~is_rare).toArrow().sort_by([("n", "descending")])
    )
    return frequent_table, (
        contexts.filter(is_rare).drop("n") if max_rare_count else None
    )


def _merge_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    merged_pages, n_cells = [], 0
    for _, parts in groupby(
        (row for batch in batches for row in batch.to_pylist()), lambda row: row["page"]
    ):
        merged_pages.append(_merge_page_parts(parts))
        if (n_cells := n_cells + len(merged_pages[-1][0])) >= _CELLS_COMBINED:
            totals = tuple(map(np.concatenate, zip(*merged_pages)))
            merged_pages = []
            n_cells = 0
            yield totals
    if merged_pages:
        yield tuple(map(np.concatenate, zip(*merged_pages)))


def _merge_page_parts(parts: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    partial_counts, n_pending = [], 0
    for part in parts:
        page_bytes = pa.decompress(part["cells"], 16 * part["size"], "zstd")
        deltas, counts = (
            np.frombuffer(page_bytes, np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.int64)
            .T
        )
        partial_counts.append((np.cumsum(deltas), counts))
        if (n_pending := n_pending + len(counts)) >= _CELLS_COMBINED:
            partial_counts = [merge_counts(partial_counts)]
            n_pending = 0
    return merge_counts(partial_counts)


def _context_rows(cells: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    run_starts, run_lengths = find_runs(cells >> 4)
    for block in blocks(len(run_starts), _CONTEXTS_AT_ONCE):
        cell_slice = slice(
            run_starts[block.start], run_starts[block.start] + run_lengths[block].sum()
        )
        nibble_counts = np.zeros((16, block.stop - block.start), np.int64)
        nibble_counts[cells[cell_slice] & 15, sequence_indices(run_lengths[block])] = (
            counts[cell_slice]
        )
        odds = Strings(
            _log_odds(nibble_counts)[_HALVES].T.ravel(),
            16 * np.arange(block.stop - block.start + 1),
        )
        yield {
            "context": cells[run_starts[block]] & -16,
            "n": nibble_counts.sum(axis=0),
            "odds": odds.to_arrow(),
        }


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each column of nibble counts to a binary tree of the quantised log odds of a 1 bit, given its prefix."""
    odds = np.zeros(counts.shape, np.int8)
    for level in (8, 4, 2, 1):
        zeros, ones = counts[0::2], counts[1::2]
        counts = zeros + ones
        quantised = 2 * np.round(
            np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)) / ODDS_STEP / 2
        ).clip(-63, 63)
        odds[level : 2 * level] = quantised + (counts >= _ATTESTED_FROM)
    return odds
