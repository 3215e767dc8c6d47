"""Vectorized key lookups in a broadcast table, using a hash index that is built once and reused across batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_RATIO_64, blocks, gather


@dataclass(frozen=True, eq=False)
class KeyIndex:
    """A linear-probing hash table of non-negative 64-bit keys. Lookups are exact; missing keys map to row 0."""

    slots: np.ndarray
    keys: np.ndarray

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        slot_idx = self._first_places(keys)
        rows = gather(self.slots, slot_idx).astype(np.int64)
        pending = np.flatnonzero(gather(self.keys, rows) != keys)
        pending = pending[rows[pending] != 0]
        slot_idx, keys = slot_idx[pending], keys[pending]
        while len(pending):
            slot_idx += 1
            rows[pending] = probed_rows = gather(self.slots, slot_idx)
            (collisions,) = np.logical_and(
                probed_rows, gather(self.keys, probed_rows) != keys
            ).nonzero()
            pending = pending[collisions]
            slot_idx = slot_idx[collisions]
            keys = keys[collisions]
        return rows

    def _first_places(self, keys: np.ndarray) -> np.ndarray:
        hashes = (keys ^ keys >> 29).view(np.uint64)
        hashes *= GOLDEN_RATIO_64
        hashes >>= 65 - len(self.slots).bit_length()
        return hashes.view(np.int64)


def build_key_index(keys: np.ndarray) -> KeyIndex:
    """Build an index from key to 1-based row number. Earlier keys need fewer probes; duplicate keys share a row."""
    index = KeyIndex(
        np.zeros(2 << len(keys).bit_length(), np.int32), np.append(-1, keys)
    )
    for block in blocks(len(keys), 1 << 16):
        rows = np.arange(block.stop, block.start, -1)
        slot_idx = index._first_places(index.keys[rows])
        while len(rows):
            is_free = index.slots[slot_idx] == 0
            index.slots[slot_idx[is_free]] = rows[is_free]
            is_collision = index.keys[index.slots[slot_idx]] != index.keys[rows]
            rows = rows[is_collision]
            slot_idx = (slot_idx[is_collision] + 1) % len(index.slots)
    return index
