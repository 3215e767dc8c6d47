"""ProbMinHash signatures of weighted word shingles (Ertl, 2020), and the similarity that they estimate.

Each shingle generates arrivals at random slots, as a Poisson process whose rate is its relative frequency in
the text. Each slot keeps the shingle with the earliest arrival. Random draws are seeded by the shingle alone,
so two texts agree in a slot with probability equal to their probability Jaccard similarity (Moulton and
Jiang, 2018). When no shingle repeats, this is the ordinary Jaccard similarity of the two sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import (
    hash_combine,
    ngram_hashes,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    find_runs,
)
from ledgerloom.llm.strings import Strings, Words

_MOST_ARRIVALS_PER_DRAW = 256


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, sorted by hash, with relative frequencies in ``shares``."""

    hashes: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Strings, size: int) -> Shingles:
        """Build ASCII-lower-cased shingles of ``size`` words. A shorter text with any words yields one shingle."""
        words = Words.of(texts.lower())
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
        starts = lengths_to_offsets(padded_counts)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()

        counts = np.maximum(padded_counts - size + 1, 0)
        hashes = ngram_hashes(padded, size)[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, stop in zip(offsets[:-1], offsets[1:]):
            hashes[start:stop].sort()
        text_idx = sequence_indices(counts)
        run_starts, frequencies = find_runs(text_idx, hashes)
        return cls(
            hashes[run_starts],
            frequencies / counts[text_idx[run_starts]],
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text_slice: slice) -> Shingles:
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        shingle_slice = slice(offsets[0], offsets[-1])
        return Shingles(
            self.hashes[shingle_slice], self.shares[shingle_slice], offsets - offsets[0]
        )

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute each text's signature: a 16-bit hash of the earliest arrival in each slot."""
        slot_offsets = sequence_indices(np.diff(self.offsets)) * n_slots
        min_times = np.full(len(self) * n_slots, np.inf)
        signatures = np.zeros(len(self) * n_slots, np.uint16)
        active = np.arange(len(self.hashes))
        elapsed = np.zeros(len(self.hashes))
        n_drawn = 0
        while len(active):
            n_arrivals = min(max(1, n_drawn // 2), _MOST_ARRIVALS_PER_DRAW)
            random_bits = hash_combine(
                np.arange(n_drawn, n_drawn + n_arrivals)[:, None], self.hashes[active]
            )
            interarrival_times = (
                -np.log(((random_bits >> 32) + 0.5) / 2**32) / self.shares[active]
            )
            arrival_times = elapsed + np.cumsum(interarrival_times, axis=0)
            slot = slot_offsets[active] + (
                (random_bits >> 16 & 0xFFFF) * n_slots >> 16
            ).view(np.int64)
            np.minimum.at(min_times, slot.ravel(), arrival_times.ravel())
            is_earliest = arrival_times == min_times[slot]
            signatures[slot[is_earliest]] = random_bits[is_earliest].astype(np.uint16)

            # Stop early: once a shingle passes its text's largest slot minimum, it cannot update any slot.
            stop_times = min_times.reshape(-1, n_slots).max(axis=1)
            is_active = arrival_times[-1] < stop_times[slot_offsets[active] // n_slots]
            active = active[is_active]
            elapsed = arrival_times[-1, is_active]
            n_drawn = n_drawn + n_arrivals
        return signatures.reshape(-1, n_slots)

    def similarity(self, first: int, second: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts in the batch.

        Sums ``1 / sum(max(x / x[i], y / y[i]))`` over the common shingles ``i``. After sorting by ``x / y``,
        each inner sum is a suffix sum of ``x`` divided by ``x[i]`` plus a prefix sum of ``y`` divided by ``y[i]``.
        """
        left = self[first : first + 1]
        right = self[second : second + 1]
        _, left_idx, right_idx = np.intersect1d(
            left.hashes, right.hashes, assume_unique=True, return_indices=True
        )
        x = left.shares[left_idx]
        y = right.shares[right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def shared_mass(self) -> np.ndarray:
        """Return the total weight of each text's shingles that also occur in another text of the batch.

        Two texts with shared mass ``s`` and ``t`` have a similarity of at most ``1 / (1 / s + 1 / t - 1)``.
        """
        order = np.argsort(self.hashes)
        _, doc_frequencies = find_runs(self.hashes[order])
        shared = order[np.repeat(doc_frequencies > 1, doc_frequencies)]
        return np.bincount(
            sequence_indices(np.diff(self.offsets))[shared],
            self.shares[shared],
            len(self),
        )
