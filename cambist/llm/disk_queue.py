"""Task-local arrays and priority queues that spill to disk when they exceed a memory limit."""

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class SpillConfig(NamedTuple):
    """Spill settings for a task: the directory, the memory limit per array or queue, and the block size in items.

    Spill files are anonymous temporary files that last no longer than the task, so failed tasks need no cleanup.
    """

    folder: str
    memory_bytes: int = 2**23
    block: int = 2**16

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds the memory limit."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as spill_file:
            return np.asarray(np.memmap(spill_file, dtype, "w+", shape=(length,)))

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        """Split the index range ``[start, stop)`` into slices of at most one block."""
        return (
            slice(offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        )


class _Spilled(NamedTuple):
    offset: int
    size: int


class DiskQueue:
    """A bucket priority queue of 64-bit records, with FIFO ordering within each priority."""

    def __init__(self, space: SpillConfig):
        self._space = space
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._spilled: dict[int, deque[_Spilled]] = defaultdict(deque)
        self._held_bytes = 0
        self._file = None

    def __enter__(self) -> "DiskQueue":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Enqueue at most one block of records. Records with the same priority must be contiguous."""
        run_starts = np.flatnonzero(np.diff(priorities, prepend=-1))
        for priority, (start, stop) in zip(
            priorities[run_starts].tolist(),
            pairwise([*run_starts.tolist(), len(records)]),
        ):
            self._held[priority].append(records[start:stop].copy())
        self._held_bytes += records.nbytes
        if self._held_bytes > self._space.memory_bytes:
            self._spill()

    def pop(self, priority: int) -> np.ndarray:
        """Dequeue up to one block of the oldest records with ``priority``, returning all of them if they fit."""
        chunks = [np.zeros(0, np.int64)]
        remaining_capacity = self._space.block
        spilled_runs = self._spilled[priority]
        buffered_runs = self._held[priority]
        while (runs := spilled_runs or buffered_runs) and runs[
            0
        ].size <= remaining_capacity:
            run = runs.popleft()
            remaining_capacity -= run.size
            if runs is spilled_runs:
                self._file.seek(run.offset)
                chunks.append(np.frombuffer(self._file.read(8 * run.size), np.int64))
            else:
                self._held_bytes -= run.nbytes
                chunks.append(run)
        return np.concatenate(chunks)

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile(dir=self._space.folder)
        offset = self._file.seek(0, 2)
        for priority, buffered_runs in self._held.items():
            while buffered_runs:
                run = buffered_runs.popleft()
                self._spilled[priority].append(_Spilled(offset, run.size))
                offset += self._file.write(run.data)
        self._held_bytes = 0
