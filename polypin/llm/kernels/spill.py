"""Arrays and priority queues that spill to disk when they exceed their memory budget."""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class ScratchSpace:
    """A task's spill directory and the memory budget, in bytes, for each array or queue.

    Spill files are anonymous, so they are cleaned up however the task exits.
    """

    folder: str
    memory_bytes: int

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return max(self.memory_bytes // 128, 8)

    def blocks(self, count: int) -> Iterator[slice]:
        """Split ``count`` items into block-sized slices."""
        return (
            slice(i, min(i + self.block, count)) for i in range(0, count, self.block)
        )

    def file(self) -> BinaryIO:
        """Create an empty temporary file in the spill directory."""
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, count: int, dtype: np.dtype) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the memory budget."""
        if count * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(count, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))


class Spool:
    """An append-only array builder that can spill to disk."""

    def __init__(self, scratch: ScratchSpace, dtype: np.dtype):
        self._scratch, self._dtype = scratch, dtype
        self._held, self._file = bytearray(), None

    def append(self, values: np.ndarray) -> None:
        """Append the values, spilling the buffer if it exceeds the memory budget."""
        self._held += np.asarray(values, self._dtype).tobytes()
        if len(self._held) > self._scratch.memory_bytes:
            self._file = self._file or self._scratch.file()
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        """Return all values as one array, memory-mapped if any were spilled."""
        if self._file is None:
            return np.frombuffer(self._held, self._dtype)
        with self._file as file:
            file.write(self._held)
            file.flush()
            self._held = bytearray()
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class SpillQueue:
    """A priority queue of 64-bit records, with FIFO order within each priority.

    Records are pushed and popped in runs. Runs are buffered as arrays until the queue exceeds its
    memory budget. All buffered runs are then spilled, keeping only their file offsets and sizes.
    """

    def __init__(self, scratch: ScratchSpace):
        self._scratch, self._file = scratch, None
        self._priorities: list[int] = []
        self._written: dict[int, deque[tuple[int, int]]] = {}
        self._held: dict[int, deque[np.ndarray]] = {}
        self._held_bytes = 0

    def __enter__(self) -> "SpillQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def least(self) -> int | None:
        """Return the minimum priority in the queue, or None if it is empty."""
        return self._priorities[0] if self._priorities else None

    def push(self, priority: int, records: np.ndarray) -> None:
        """Enqueue a run of records with the given priority."""
        if priority not in self._held:
            heapq.heappush(self._priorities, priority)
            self._written[priority], self._held[priority] = deque(), deque()
        self._held[priority].append(records.copy())
        self._held_bytes += records.nbytes
        if self._held_bytes > self._scratch.memory_bytes:
            self._spill()

    def pop(self, target_count: float = np.inf) -> np.ndarray:
        """Pop minimum-priority runs, oldest first, until they reach ``target_count`` records."""
        priority = self._priorities[0]
        spilled = self._written[priority]
        buffered = self._held[priority]
        runs, count = [], 0
        while count < target_count and (spilled or buffered):
            if spilled:
                offset, size = spilled.popleft()
                runs.append(
                    np.frombuffer(os.pread(self._file.fileno(), size, offset), np.int64)
                )
            else:
                runs.append(buffered.popleft())
                self._held_bytes -= runs[-1].nbytes
            count += len(runs[-1])
        if not spilled and not buffered:
            heapq.heappop(self._priorities)
            del self._written[priority], self._held[priority]
        return np.concatenate(runs)

    def _spill(self) -> None:
        self._file = self._file or self._scratch.file()
        for priority, buffered in self._held.items():
            records = np.concatenate([np.empty(0, np.int64), *buffered])
            for block in self._scratch.blocks(len(records)):
                self._written[priority].append(
                    (self._file.tell(), records[block].nbytes)
                )
                self._file.write(records[block])
            buffered.clear()
        self._file.flush()
        self._held_bytes = 0
