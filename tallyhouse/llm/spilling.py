"""Task-local queues of Arrow rows that spill to files when they exceed a memory budget."""

import heapq
import uuid
from collections import Counter, deque
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tallyhouse.llm.arrays import find_runs, stable_argsort

_DIGIT_BITS = 8
_REDISTRIBUTE_BATCH_ROWS = 1 << 16


class SpillStore:
    """Stores record batches by handle, spilling them to a new subdirectory of ``location``."""

    def __init__(self, location: str, memory_bytes: int):
        self._location = quote(f"{location}/{uuid.uuid4().hex}", safe=":/@")
        self._memory_bytes = memory_bytes
        self._tickets = count()
        self._held: dict[int, pa.RecordBatch] = {}
        self._held_bytes = 0
        self._written: dict[int, tuple[str, int, int, pa.Schema]] = {}
        self._unread: Counter[str] = Counter()
        self._files = self._folder = None
        self.spilled_bytes = 0

    def __enter__(self) -> "SpillStore":
        return self

    def __exit__(self, *_) -> None:
        if self._folder:
            self._files.delete_dir(self._folder)

    def put(self, batch: pa.RecordBatch) -> int:
        handle = next(self._tickets)
        # Store a copy, because a slice would keep its parent's entire buffers in memory.
        self._held[handle] = batch = pa.concat_batches([batch])
        self._held_bytes += batch.get_total_buffer_size()
        if self._held_bytes > self._memory_bytes:
            self._spill(str(handle))
        return handle

    def take(self, handle: int) -> pa.RecordBatch:
        if (batch := self._held.pop(handle, None)) is not None:
            self._held_bytes -= batch.get_total_buffer_size()
            return batch
        path, offset, size, schema = self._written.pop(handle)
        with self._files.open_input_file(path) as file:
            batch = pa.ipc.read_record_batch(file.read_at(size, offset), schema)
        self._unread[path] -= 1
        if not self._unread[path]:
            self._files.delete_file(path)
        return batch

    def _spill(self, filename: str) -> None:
        if not self._folder:
            uri = self._location.replace("s3a://", "s3://", 1)
            self._files, spill_dir = pyarrow.fs.FileSystem.from_uri(uri)
            self._files.create_dir(spill_dir)
            self._folder = spill_dir
        path = f"{self._folder}/{filename}"
        with self._files.open_output_stream(path) as file:
            for handle, batch in self._held.items():
                self._written[handle] = (
                    path,
                    file.tell(),
                    file.write(batch.serialize()),
                    batch.schema,
                )
        self._unread[path] = len(self._held)
        self.spilled_bytes += self._held_bytes
        self._held, self._held_bytes = {}, 0


class SpillingQueue:
    """A priority queue of rows, implemented as a radix heap, with FIFO order for equal priorities.

    Pushed priorities must be non-negative and no lower than the last one popped. Priorities near
    the current minimum each get their own bucket. More distant ones share a bucket by their leading
    digits and are redistributed when it reaches the front, so a push never splits into more than a
    few hundred batches.
    """

    def __init__(self, store: SpillStore):
        self._store, self._front = store, 0
        self._lanes: dict[int, deque[int]] = {}
        self._least_in_shared: dict[int, int] = {}
        self._heap: list[int] = []

    def push(self, rows: pa.RecordBatch, priorities: np.ndarray) -> None:
        if not len(rows):
            return
        buckets = priorities
        diff_bits = priorities ^ self._front
        min_shift, max_shift = (
            _lower_bits(int(bound)) for bound in (diff_bits.min(), diff_bits.max())
        )
        for shift in range(max(min_shift, _DIGIT_BITS), max_shift + 1, _DIGIT_BITS):
            buckets = np.where(
                diff_bits >> shift, priorities >> shift << shift, buckets
            )

        rows = rows.append_column("priority", pa.array(priorities))
        if (buckets[1:] < buckets[:-1]).any():
            order = stable_argsort(buckets)
            rows, buckets = rows.take(order), buckets[order]
        starts, lengths = find_runs(buckets)
        min_priorities = np.minimum.reduceat(rows["priority"].to_numpy(), starts)
        bucket_slices = np.column_stack(
            [buckets[starts], min_priorities, starts, lengths]
        )
        for bucket, min_priority, start, length in bucket_slices.tolist():
            if bucket not in self._lanes:
                self._lanes[bucket] = deque()
                heapq.heappush(self._heap, bucket)
            if _lower_bits(bucket ^ self._front):
                self._least_in_shared[bucket] = min(
                    min_priority, self._least_in_shared.get(bucket, min_priority)
                )
            self._lanes[bucket].append(self._store.put(rows.slice(start, length)))

    def drain(self, limit: float = np.inf) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Pop and yield ``(priority, batch)`` pairs, with a soft cap of ``limit`` rows per batch.

        Rows may be pushed between iterations.
        """
        while self._heap:
            bucket = self._heap[0]
            handles = self._lanes[bucket]
            is_shared = bucket in self._least_in_shared
            self._front = self._least_in_shared.pop(bucket, bucket)
            while handles and not is_shared:
                yield bucket, self._take(handles, limit).drop_columns("priority")
            del self._lanes[heapq.heappop(self._heap)]
            while handles:
                rows = self._take(handles, _REDISTRIBUTE_BATCH_ROWS)
                self.push(rows.drop_columns("priority"), rows["priority"].to_numpy())

    def _take(self, handles: deque[int], limit: float) -> pa.RecordBatch:
        batches = []
        while handles and limit >= 0:
            batches.append(self._store.take(handles.popleft()))
            limit -= len(batches[-1])
        return pa.concat_batches(batches) if len(batches) > 1 else batches[0]


def _lower_bits(value: int) -> int:
    """Return the number of bits below the most significant radix digit of ``value``."""
    return max(value.bit_length() - 1, 0) // _DIGIT_BITS * _DIGIT_BITS
