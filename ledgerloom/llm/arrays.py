"""NumPy utilities for ragged data: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    return mix(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + second.astype(np.uint64, copy=False)
    )


def ngram_hashes(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Hash every n-gram of size ``length``, given the hashes of all n-grams of size ``width``."""
    while width < length:
        step = min(width, length - width)
        hashes = hash_combine(hashes[:-step], hashes[step:])
        width += step
    return hashes


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows of ``values`` by index. Out-of-range indices wrap around, which is faster than bounds checking."""
    return values.take(indices, axis=0, mode="wrap")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and disjoint."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=length),
    )


def merge_spans(
    sequence_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each sequence. Positions are offsets into the flat array."""
    order = np.argsort(starts, kind="stable")
    sequence_ids = sequence_ids[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = run_start_mask(sequence_ids)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        sequence_ids[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def blocks(length: int, block_size: int, backwards: bool = False) -> Iterator[slice]:
    """Split ``range(length)`` into slices of at most ``block_size`` elements."""
    starts = range(0, length, block_size)
    return (
        slice(start, min(start + block_size, length))
        for start in (reversed(starts) if backwards else starts)
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
