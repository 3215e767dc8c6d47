"""Build suffix and LCP arrays by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is S-type (``is_rising``) if it is smaller than the next suffix, and L-type otherwise. An S-type suffix
that follows an L-type suffix is an LMS suffix ("valley" in method names). Given the sorted LMS suffixes, a forward
pass sorts the L-type suffixes and a backward pass then sorts all suffixes. To sort the LMS suffixes, the same two
passes sort the LMS substrings, each substring is named by its rank, and the resulting reduced string, at most
half as long, is sorted recursively.

Each pass is driven by a disk-backed priority queue of tuples: a suffix position and its longest common prefix
(LCP) length with the previous tuple. Popping a suffix induces the one that starts a symbol earlier, whose LCP is
one more than the minimum popped since its neighbour was induced. Every step processes one block at a time, and
every array that grows with the text is memory-mapped once it exceeds the memory budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from ledgerloom.llm.arrays import run_start_mask, find_runs
from ledgerloom.llm.spill import DiskQueue, SpillConfig

MAX_COMMON_PREFIX = 0xFFFE

# Suffix start positions, and the LCP length of each suffix with its predecessor.
Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    data: np.ndarray, max_lcp: int, spill_config: SpillConfig
) -> Suffixes:
    """Return the suffix array and LCP array of a byte array, with LCP values capped at ``max_lcp``."""
    if not 1 <= max_lcp <= MAX_COMMON_PREFIX:
        raise ValueError(f"limit must be between 1 and {MAX_COMMON_PREFIX}")
    symbols = spill_config.array(len(data) + 1, np.uint16)
    for block in spill_config.blocks(len(data)):
        symbols[block] = data[block].astype(np.uint16) * 2 + 1
    positions, lcp = _SentinelText(symbols, symbols, spill_config).sort(max_lcp)
    return positions[1:], lcp[1:]


class _SentinelText:
    """A string terminated by a unique 0 sentinel.

    ``lanes`` holds each position's bucket, which is its queue priority and increases with the symbol. An odd
    bucket holds a single symbol with any number of suffixes. An even bucket holds a range of symbols whose
    suffixes together fit in one block.
    """

    def __init__(
        self, symbols: np.ndarray, buckets: np.ndarray, spill_config: SpillConfig
    ):
        self.symbols = symbols
        self.lanes = buckets
        self.space = spill_config
        self.position_type = np.int32 if len(symbols) < 2**31 else np.int64
        self.is_rising = spill_config.array(len(symbols), bool)
        self.is_rising[-1] = True
        for block in spill_config.blocks(len(symbols) - 1, backwards=True):
            current = symbols[block]
            following = symbols[block.start + 1 : block.stop + 1]
            run_ends = np.flatnonzero(current != following)
            is_s_type = np.append(
                current[run_ends] < following[run_ends], self.is_rising[block.stop]
            )
            self.is_rising[block] = np.repeat(
                is_s_type, np.diff(run_ends, prepend=-1, append=len(current) - 1)
            )

    def sort(self, max_lcp: int) -> Suffixes:
        lms = self._valleys()
        if not len(lms):
            return np.zeros(1, self.position_type), np.zeros(1, np.uint16)
        return self._sweep_twice(self._sorted_valleys(lms, max_lcp), max_lcp)

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.is_rising[positions] & ~self.is_rising[positions - 1]

    def _valleys(self) -> np.ndarray:
        lms = self.space.array(len(self.symbols) // 2, self.position_type)
        count = 0
        for block in self.space.blocks(len(self.symbols) - 1):
            offsets = np.flatnonzero(
                self.is_rising[block.start + 1 : block.stop + 1]
                & ~self.is_rising[block]
            )
            lms[count : count + len(offsets)] = offsets + block.start + 1
            count += len(offsets)
        return lms[:count]

    def _sorted_valleys(self, lms: np.ndarray, max_lcp: int) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in sorted order, with their LCP values.

        An LCP spans the LMS substrings whose names match, then extends into the first pair that differs.
        """
        order, reduced_lcp = self._sort_names(lms, (max_lcp + 1) // 2)
        for block in self.space.blocks(len(order)):
            curr = order[block]
            prev = order[np.arange(block.start, block.stop) - 1]
            mismatch_starts = (
                lms[curr + reduced_lcp[block]],
                lms[prev + reduced_lcp[block]],
            )
            base_lcp = np.minimum(mismatch_starts[0] - lms[curr], max_lcp)
            yield lms[curr], base_lcp + self._compare(
                *mismatch_starts, (max_lcp - base_lcp) * (curr != prev)
            )

    def _sort_names(self, lms: np.ndarray, max_lcp: int) -> Suffixes:
        """Name each LMS substring by its rank, and sort the suffixes of the reduced string."""
        spill_config, count = self.space, len(lms)
        lms_index = spill_config.array(len(self.symbols) // 2 + 1, self.position_type)
        for block in spill_config.blocks(count):
            lms_index[lms[block] // 2] = np.arange(block.start, block.stop)
        by_substring, _ = self._sweep_twice(
            (self._by_lane(lms[block]) for block in spill_config.blocks(count)), 0
        )

        order = spill_config.array(count, self.position_type)
        write_pos = 0
        for block in spill_config.blocks(len(by_substring)):
            block_lms = by_substring[block][self._is_valley(by_substring[block])]
            order[write_pos : write_pos + len(block_lms)] = lms_index[block_lms // 2]
            write_pos += len(block_lms)

        names = spill_config.array(count, self.position_type)
        last_name = -1
        pivots = []
        for block in spill_config.blocks(count):
            pair = order[block], order[np.arange(block.start, block.stop) - 1]
            length, prev_length = (
                lms.take(side + 1, mode="clip") - lms[side] + 1 for side in pair
            )
            compare_length = length * ((length == prev_length) & (length > 1))
            ranks = last_name + np.cumsum(
                self._compare(lms[pair[0]], lms[pair[1]], compare_length) < length
            )
            names[order[block]], last_name = ranks, ranks[-1]
            pivots.append(ranks[0])
        if last_name == count - 1:
            return order, spill_config.array(count, np.uint16)

        del lms_index, by_substring, order
        buckets = spill_config.array(count, np.int32)
        pivots = np.unique(pivots)
        for block in spill_config.blocks(count):
            pivot_idx = np.searchsorted(pivots, names[block], "right")
            buckets[block] = 2 * pivot_idx - (pivots[pivot_idx - 1] == names[block])
        return _SentinelText(names, buckets, spill_config).sort(max_lcp)

    def _by_lane(self, positions: np.ndarray) -> Suffixes:
        return positions[_stable_argsort(self.lanes[positions])], np.zeros(
            len(positions), np.uint16
        )

    def _sweep_twice(self, lms_blocks: Iterable[Suffixes], max_lcp: int) -> Suffixes:
        """Induce the order of all suffixes from the LMS suffixes. A ``max_lcp`` of 0 skips LCP computation."""
        size = len(self.symbols)
        positions = self.space.array(size, self.position_type)
        lcp = self.space.array(size + 1, np.uint16)
        write_pos = 0
        for block_positions, block_lcp in self._sweep(lms_blocks, 1, max_lcp):
            l_type_idx = np.flatnonzero(~self.is_rising[block_positions])
            positions[write_pos : write_pos + len(l_type_idx)] = block_positions[
                l_type_idx
            ]
            lcp[write_pos : write_pos + len(l_type_idx)] = block_lcp[l_type_idx]
            write_pos += len(l_type_idx)

        # A pass enqueues all its seeds before yielding, so the second pass can safely overwrite the first's output.
        seeds = (
            (positions[block][::-1], lcp[block.start + 1 : block.stop + 1][::-1])
            for block in self.space.blocks(write_pos, backwards=True)
        )
        write_end = size
        for block_positions, block_lcp in self._sweep(seeds, -1, max_lcp):
            positions[write_end - len(block_positions) : write_end] = block_positions[
                ::-1
            ]
            lcp[write_end - len(block_positions) + 1 : write_end + 1] = block_lcp[::-1]
            write_end -= len(block_positions)
        positions[0], lcp[:2] = size - 1, 0
        return positions, lcp[:size]

    def _sweep(
        self, seeds: Iterable[Suffixes], direction: int, max_lcp: int
    ) -> Iterator[Suffixes]:
        """Yield the seeds and their induced suffixes in order: L-type on a forward pass, S-type on a backward pass.

        A queued LCP of 0 means unknown: the tuple was the first with its symbol in its block.
        """
        with closing(DiskQueue(self.space)) as queue:
            for positions, lcp in seeds:
                self._enqueue(queue, direction, positions, lcp, is_seed=True)
            last_position = len(self.symbols) - 1
            while queue:
                bucket = queue.lowest[0]
                if bucket % 2:
                    positions, lcp = _unpack(queue.pop())
                else:
                    induced, seeded = queue.pop_all((bucket, False)), queue.pop_all(
                        (bucket, True)
                    )
                    positions, lcp = _unpack(
                        self._order_lane(abs(bucket), direction, induced, seeded)
                    )
                if max_lcp:
                    unknown = np.flatnonzero(lcp == 0)
                    curr, prev = positions[unknown], np.where(
                        unknown > 0, positions[unknown - 1], last_position
                    )
                    lcp[unknown], last_position = (
                        self._compare(curr, prev, max_lcp * (curr != prev)),
                        positions[-1],
                    )
                yield positions, lcp

                induce_mask = self._induces(positions, direction)
                if bucket % 2 == 0:
                    induce_mask &= self.lanes[positions - 1] != abs(bucket)
                if induce_mask.any():
                    self._enqueue(
                        queue,
                        direction,
                        *self._induce(positions, lcp, induce_mask, max_lcp),
                        is_seed=False,
                    )

    def _induces(self, positions: np.ndarray, direction: int) -> np.ndarray:
        return (self.is_rising[positions - 1] == (direction < 0)) & (positions > 0)

    def _induce(
        self,
        positions: np.ndarray,
        lcp: np.ndarray,
        induce_mask: np.ndarray,
        max_lcp: int,
    ) -> Suffixes:
        """Return the suffixes that start one symbol before the selected ones, grouped by that symbol."""
        parents = np.flatnonzero(induce_mask)
        symbols = self.symbols[positions[parents] - 1]
        order = _stable_argsort(symbols)
        parents, induced_lcp = parents[order], np.zeros(len(parents), np.uint16)
        if max_lcp and len(parents) > 1:
            idx = np.flatnonzero(~run_start_mask(symbols[order]))
            induced_lcp[idx] = np.minimum(
                _range_minima(lcp, parents[idx - 1] + 1, parents[idx] + 1) + 1, max_lcp
            )
        return positions[parents] - 1, induced_lcp

    def _enqueue(
        self,
        queue: DiskQueue,
        direction: int,
        positions: np.ndarray,
        lcp: np.ndarray,
        is_seed: bool,
    ) -> None:
        """Enqueue suffixes by bucket. For the same first symbol, induced suffixes are ordered before seeds."""
        tuples = positions.astype(np.int64) << 16 | lcp
        buckets = self.lanes[positions]
        run_starts = np.flatnonzero(run_start_mask(buckets)).tolist()
        for start, stop in zip(run_starts, [*run_starts[1:], len(buckets)]):
            queue.push((direction * int(buckets[start]), is_seed), tuples[start:stop])

    def _order_lane(
        self, bucket: int, direction: int, induced: np.ndarray, seeded: np.ndarray
    ) -> np.ndarray:
        """Sort the tuples of a multi-symbol bucket, including those they induce within the same bucket.

        Newly induced tuples inherit the relative order of their parents, which is resolved by pointer doubling.
        """
        tuples = [induced, seeded]
        parents = [np.arange(len(induced) + len(seeded))]
        frontier = np.concatenate(tuples) >> 16
        count = len(parents[0])
        while len(frontier):
            inducing = np.flatnonzero(
                self._induces(frontier, direction)
                & (self.lanes[frontier - 1] == bucket)
            )
            parents.append(inducing + count - len(frontier))
            frontier = frontier[inducing] - 1
            count = count + len(inducing)
            tuples.append(frontier << 16)
        tuples = np.concatenate(tuples)
        parent = np.concatenate(parents)

        tiebreaker = np.full(count, len(induced))
        tiebreaker[: len(induced) + len(seeded)] = np.delete(
            np.arange(len(induced) + len(seeded) + 1), len(induced)
        )
        key = (
            direction * self.symbols[tuples >> 16].astype(np.int64) * (count + 1)
            + tiebreaker
        )
        order = np.arange(count)
        rank = np.empty(count, np.int64)
        tied = np.arange(count)
        while len(tied):
            key_order = np.argsort(key)
            order[tied] = order[tied][key_order]
            run_starts, run_lengths = find_runs(key[key_order])
            rank[order[tied]] = np.repeat(tied[run_starts], run_lengths)
            tied = tied[np.repeat(run_lengths > 1, run_lengths)]
            rows = order[tied]
            key = rank[rows] * count + rank[parent[rows]]
            parent[rows] = parent[parent[rows]]
        return tuples[order]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by direct text comparison, capped at that pair's limit."""
        lcp, active_pairs = np.zeros(len(left), np.int64), np.flatnonzero(limits > 0)
        n_compared, width = 0, 1
        while len(active_pairs):
            width = max(
                1,
                min(width, self.space.block // len(active_pairs)),
                256 // len(active_pairs),
            )
            offsets = np.arange(n_compared, n_compared + width)[:, None]
            lhs, rhs = (
                self.symbols.take(side[active_pairs] + offsets, mode="clip")
                for side in (left, right)
            )
            n_matched = np.where(lhs == rhs, n_compared + width, offsets).min(axis=0)
            lcp[active_pairs], n_compared, width = (
                n_matched,
                n_compared + width,
                2 * width,
            )
            active_pairs = active_pairs[
                (n_matched == n_compared) & (limits[active_pairs] > n_compared)
            ]
        return np.minimum(lcp, limits)


def _unpack(tuples: np.ndarray) -> Suffixes:
    return tuples >> 16, tuples.astype(np.uint16)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort. NumPy radix-sorts narrow keys; wider keys sort faster packed with their index."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Ranges must be non-empty."""
    level = np.frexp(stops - starts)[1] - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_start = level * len(values)
    return np.minimum(
        table.take(row_start + starts), table.take(row_start + stops - (1 << level))
    )
