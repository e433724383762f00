"""Task-local arrays and priority queues that spill to storage when they exceed a memory budget.

Spill files go to the shared scratch directory. They are written once and read by byte range, which
works on distributed file systems and object stores as well as mounted disks.
"""

from collections import Counter, OrderedDict, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from yieldlab.llm.arrays import iter_runs, stable_argsort


class Spill:
    """An LRU array store that holds up to ``budget_bytes`` in memory and spills the rest to files.

    Files are written to a new subdirectory of ``uri``, which is deleted when the context exits.
    """

    def __init__(self, uri: str, budget_bytes: int):
        self.budget = budget_bytes
        # Processing a batch allocates a few dozen temporary arrays of the same length.
        self.batch_length = max(budget_bytes // 1024, 8)
        self.written_bytes = 0
        self._uri = f"{uri}/{uuid4().hex}"
        self._store: FileSystem | None = None
        self._folder = ""
        self._handles = count()
        self._resident: OrderedDict[int, np.ndarray] = OrderedDict()
        self._resident_bytes = 0
        self._places: dict[int, tuple[str, int, int, np.dtype, tuple]] = {}
        self._arrays_in: Counter[str] = Counter()

    def __enter__(self) -> "Spill":
        return self

    def __exit__(self, *_: object) -> None:
        if self._store is not None:
            self._store.delete_dir(self._folder)

    def put(self, array: np.ndarray) -> int:
        """Store a copy of the array and return its handle."""
        handle = next(self._handles)
        self._admit(handle, array.copy())
        return handle

    def get(self, handle: int) -> np.ndarray:
        """Return an array without removing it from the store."""
        if handle in self._resident:
            self._resident.move_to_end(handle)
            return self._resident[handle]
        array = self._read(handle)
        self._admit(handle, array)
        return array

    def pop(self, handle: int) -> np.ndarray:
        """Remove an array from the store and return it."""
        array = (
            self._resident[handle] if handle in self._resident else self._read(handle)
        )
        self.drop(handle)
        return array

    def drop(self, handle: int) -> None:
        """Remove an array, deleting its spill file if no other arrays remain in it."""
        if handle in self._resident:
            self._resident_bytes -= self._resident.pop(handle).nbytes
        if handle in self._places:
            path = self._places.pop(handle)[0]
            self._arrays_in[path] -= 1
            if not self._arrays_in[path]:
                self._store.delete_file(path)

    def _admit(self, handle: int, array: np.ndarray) -> None:
        self._resident[handle] = array
        self._resident_bytes += array.nbytes
        if self._resident_bytes <= self.budget:
            return
        to_spill = {}
        while self._resident_bytes > self.budget * 3 // 4:
            lru_handle, evicted = self._resident.popitem(last=False)
            self._resident_bytes -= evicted.nbytes
            if lru_handle not in self._places:
                to_spill[lru_handle] = evicted
        if to_spill:
            self._write(to_spill)

    def _write(self, arrays: dict[int, np.ndarray]) -> None:
        if self._store is None:
            self._store, self._folder = FileSystem.from_uri(self._uri)
            self._store.create_dir(self._folder)
        path = f"{self._folder}/run-{next(self._handles)}"
        with self._store.open_output_stream(path, buffer_size=2**20) as file:
            for handle, array in arrays.items():
                self._places[handle] = (
                    path,
                    file.tell(),
                    array.nbytes,
                    array.dtype,
                    array.shape,
                )
                self.written_bytes += file.write(array.reshape(-1).view(np.uint8))
        self._arrays_in[path] = len(arrays)

    def _read(self, handle: int) -> np.ndarray:
        path, offset, size, dtype, shape = self._places[handle]
        with self._store.open_input_file(path) as file:
            return np.frombuffer(file.read_at(size, offset), dtype).reshape(shape)


class PagedArray:
    """A read-only array of arbitrary length, stored as pages in a ``Spill``."""

    def __init__(self, spill: Spill, dtype: np.dtype, chunks: Iterable[np.ndarray]):
        self.spill = spill
        self.dtype = dtype
        self.length = 0
        self._page_length = 32 * spill.batch_length
        self._pages: list[int] = []
        buffer: list[np.ndarray] = []
        for chunk in chunks:
            buffer.append(chunk.astype(dtype, copy=False))
            self.length += len(chunk)
            if num_full_pages := self.length // self._page_length - len(self._pages):
                split_points = self._page_length * np.arange(1, num_full_pages + 1)
                *pages, remainder = np.split(np.concatenate(buffer), split_points)
                self._pages += map(spill.put, pages)
                buffer = [remainder.copy()]
        if self.length % self._page_length:
            self._pages.append(spill.put(np.concatenate(buffer)))

    def batches(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start_index, batch)`` pairs covering all values in order."""
        for start_index in range(0, self.length, self.spill.batch_length):
            page, offset = divmod(start_index, self._page_length)
            yield start_index, self.spill.get(self._pages[page])[
                offset : offset + self.spill.batch_length
            ]

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, reading each page at most once."""
        if len(self._pages) == 1:
            return self.spill.get(self._pages[0]).take(indices)
        pages, offsets = np.divmod(indices.ravel(), self._page_length)
        order = stable_argsort(pages)
        values = np.empty(indices.size, self.dtype)
        for page, run in iter_runs(pages[order]):
            values[order[run]] = self.spill.get(self._pages[page]).take(
                offsets[order[run]]
            )
        return values.reshape(indices.shape)

    def free(self) -> None:
        """Release all pages."""
        while self._pages:
            self.spill.drop(self._pages.pop())


class BucketQueue:
    """A stable priority queue for keys dequeued in ascending order, backed by a ``Spill``.

    Tuples are the columns of an array whose first row is the key. Bucket ``b`` holds the keys in
    ``[edges[b], edges[b + 1])``, and tuples with equal keys retain their insertion order.
    """

    def __init__(self, spill: Spill, edges: np.ndarray):
        self._spill, self._edges = spill, edges
        self._buckets: dict[int, deque[int]] = defaultdict(deque)

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue a batch of tuples."""
        if (tuples[0, 1:] < tuples[0, :-1]).any():
            tuples = tuples.take(stable_argsort(tuples[0]), axis=1)
        offsets = np.searchsorted(tuples[0], self._edges.astype(tuples.dtype))
        nonempty = np.flatnonzero(np.diff(offsets))
        for bucket, start, end in np.stack(
            [nonempty, offsets[nonempty], offsets[nonempty + 1]], 1
        ).tolist():
            self._buckets[bucket].append(self._spill.put(tuples[:, start:end]))

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Dequeue a bucket's tuples in batches, including any pushed during iteration."""
        handles = self._buckets[bucket]
        while handles:
            chunks, length = [], 0
            while handles and length < self._spill.batch_length:
                chunks.append(self._spill.pop(handles.popleft()))
                length += chunks[-1].shape[1]
            yield np.concatenate(chunks, axis=1)
