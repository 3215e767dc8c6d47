"""Arrays and a priority queue that spill to disk, for tasks whose data may not fit in memory.

Spill files are anonymous and private to one task attempt. They are deleted when it ends, even on failure.
"""

from __future__ import annotations

import heapq
import os
import struct
import tempfile
import weakref
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from typing import IO
from urllib.parse import urlparse

import numpy as np
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from ledgerloom.llm.arrays import blocks
from ledgerloom.session import get_shared_folder

SPILL_FOLDER_SETTING = "spark.ledgerloom.spillDir"

# Queue page header: the file offset of the next page with the same priority, then this page's payload size.
_PAGE_HEADER = "<qq"
_NO_PAGE = -1


def spill_folder(spark: SparkSession) -> str:
    """Return ``spark.ledgerloom.spillDir``, falling back to the shared folder. The result must be a mounted path."""
    uri = urlparse(
        spark.conf.get(SPILL_FOLDER_SETTING, None) or get_shared_folder(spark)
    )
    if uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {SPILL_FOLDER_SETTING} to a folder that is mounted on every executor"
        )
    return uri.path


@dataclass
class SpillConfig:
    """An approximate memory budget of ``memory_bytes``, and the folder to spill to when it is exceeded."""

    folder: str
    memory_bytes: int
    _array_bytes: int = field(default=0, init=False)

    @property
    def block(self) -> int:
        """The maximum number of items to process at once."""
        return max(2, self.memory_bytes >> 9)

    def blocks(self, length: int, backwards: bool = False) -> Iterator[slice]:
        return blocks(length, self.block, backwards)

    def file(self) -> IO[bytes]:
        """Create a spooled temporary file, which stays in memory while it is small."""
        Path(self.folder).mkdir(parents=True, exist_ok=True)
        return tempfile.SpooledTemporaryFile(self.memory_bytes // 16, dir=self.folder)

    def array(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if live in-memory arrays would exceed a quarter of the budget."""
        n_bytes = length * np.dtype(dtype).itemsize
        if self._array_bytes + n_bytes <= self.memory_bytes // 4:
            array = np.zeros(length, dtype)
            self._account(n_bytes)
            weakref.finalize(array, self._account, -n_bytes)
            return array
        with self.file() as file:
            file.rollover()
            return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)

    def _account(self, delta_bytes: int) -> None:
        self._array_bytes += delta_bytes


@dataclass(slots=True)
class _PriorityBucket:
    """The items of one priority: a linked list of pages on disk, followed by an in-memory buffer."""

    first_page: int = _NO_PAGE
    last_page: int = _NO_PAGE
    held: bytearray = field(default_factory=bytearray)


class DiskQueue:
    """A priority queue of 64-bit items, pushed and popped in blocks. Items of equal priority are FIFO."""

    def __init__(self, spill_config: SpillConfig):
        self._space = spill_config
        self._file = spill_config.file()
        self._priorities: list = []
        self._waiting: dict[Hashable, _PriorityBucket] = {}
        self._bytes_held = 0

    def __bool__(self) -> bool:
        return bool(self._priorities)

    @property
    def lowest(self):
        return self._priorities[0]

    def push(self, priority: Hashable, items: np.ndarray) -> None:
        if priority not in self._waiting:
            heapq.heappush(self._priorities, priority)
            self._waiting[priority] = _PriorityBucket()
        self._waiting[priority].held += items.tobytes()
        self._bytes_held += items.nbytes
        if self._bytes_held > self._space.memory_bytes // 16:
            self._spill()

    def pop(self) -> np.ndarray:
        """Remove and return up to one block of items with the lowest priority value."""
        bucket = self._waiting[self.lowest]
        if bucket.first_page == _NO_PAGE:
            data = self._take_block(bucket)
        else:
            self._file.seek(bucket.first_page)
            bucket.first_page, size = struct.unpack(
                _PAGE_HEADER, self._file.read(struct.calcsize(_PAGE_HEADER))
            )
            data = self._file.read(size)
        if bucket.first_page == _NO_PAGE and not bucket.held:
            del self._waiting[heapq.heappop(self._priorities)]
        return np.frombuffer(data, np.int64)

    def pop_all(self, priority: Hashable) -> np.ndarray:
        """Remove and return all items with ``priority``. The queue must not contain a lower priority value."""
        parts = [np.empty(0, np.int64)]
        while self and self.lowest == priority:
            parts.append(self.pop())
        return np.concatenate(parts)

    def close(self) -> None:
        self._file.close()

    def _take_block(self, bucket: _PriorityBucket) -> bytearray:
        data = bucket.held[: 8 * self._space.block]
        del bucket.held[: len(data)]
        self._bytes_held -= len(data)
        return data

    def _spill(self) -> None:
        for bucket in self._waiting.values():
            while data := self._take_block(bucket):
                page_offset = self._file.seek(0, os.SEEK_END)
                self._file.write(struct.pack(_PAGE_HEADER, _NO_PAGE, len(data)) + data)
                if bucket.first_page == _NO_PAGE:
                    bucket.first_page = page_offset
                else:
                    self._file.seek(bucket.last_page)
                    self._file.write(page_offset.to_bytes(8, "little"))
                bucket.last_page = page_offset
