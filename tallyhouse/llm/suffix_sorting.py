"""External-memory induced suffix sorting, based on Bingmann, Fischer and Osipov (2013).

A suffix is *L-type* if it sorts after the next suffix, and *S-type* otherwise. An S-type suffix
that follows an L-type one is an *LMS suffix* ("valley"), and an *LMS substring* (``stretch``) runs
from one LMS position to the next. Once the LMS suffixes are sorted, an ascending pass induces the
order of each L-type suffix from its successor, and a descending pass does the same for S-type
suffixes. The LMS suffixes are sorted by assigning lexicographic names to the LMS substrings and
recursing on the much shorter reduced text.

The text is never accessed randomly. Each suffix is a row in a spilling priority queue and carries
the substring needed to induce its predecessors, so only a few batches are in memory at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    flatten,
    batch_by_size,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
    substrings,
)
from tallyhouse.llm.spilling import SpillingQueue, SpillStore

# Sentinel that terminates each string. All other symbols are positive.
_END = 0
_RISING, _FALLING = 1, -1
# A lexicographic name is a bucket ID followed by this many bits for the offset within the bucket.
_NAME_BITS = 24
_LAST_BUCKET = 2**38 - 1
# A chunk of complete strings: their symbols, plus payload columns with one value per suffix.
type _Chunk = tuple[np.ndarray, dict[str, np.ndarray]]


def sort_suffixes(
    strings: Iterable[pa.RecordBatch],
    store: SpillStore,
    depth: int,
    batch_rows: int = 1 << 16,
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix array of all ``strings`` in batches, in descending order.

    Input rows have ``text`` (bytes), the ``address`` of the first byte, and a ``label``. Output
    rows have the suffix's ``address``, its string's ``label``, and ``common``: the length of the
    longest common prefix (LCP) with the previous output row, capped at ``depth``.
    """

    def to_chunk(batch: pa.RecordBatch) -> _Chunk:
        data, offsets = flatten(batch["text"])
        lengths = np.diff(offsets) + 1
        return np.insert(data.astype(np.int16) + 1, offsets[1:], _END), {
            "address": concat_ranges(batch["address"].to_numpy(), lengths),
            "label": np.repeat(batch["label"].to_numpy(), lengths),
        }

    chunks = (to_chunk(batch) for batch in strings if len(batch))
    for suffixes in _ByteLevel(store, batch_rows, depth).sort(chunks):
        yield suffixes.select(["address", "label", "common"])


def _with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


class _RecursionLevel:
    """One recursion level of the sort, operating on a text of lexicographic names.

    Each suffix row has its LMS substring (``stretch``), its position in it (``place``) and the
    ``symbol`` at that position. Queues order rows by bucket, the high bits of the symbol. A bucket
    holds either one symbol, whose rows arrive sorted, or several rare symbols, whose rows together
    fit in one batch.
    """

    # Big-endian, so that substrings can be compared bytewise.
    symbol_type = np.dtype(">i8")
    bucket_bits = _NAME_BITS

    def __init__(self, store: SpillStore, batch_rows: int):
        self._store, self._batch_rows = store, batch_rows

    def sort(self, chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
        ascending_queue = SpillingQueue(self._store)
        for seeds in self._sorted_valleys(chunks):
            ascending_queue.push(seeds, self._priorities(seeds, _RISING))
        l_type_handles = [
            self._store.put(suffixes.filter(suffixes["seed"].to_numpy() == 0))
            for suffixes in self._sweep(ascending_queue, _RISING)
            if not suffixes["seed"].to_numpy().all()
        ]
        descending_queue = SpillingQueue(self._store)
        for suffixes in self._backwards(l_type_handles):
            seeds = _with_columns(suffixes, seed=np.ones(len(suffixes), np.int8))
            descending_queue.push(seeds, self._priorities(seeds, _FALLING))
        return self._sweep(descending_queue, _FALLING)

    def _sorted_valleys(self, chunks: Iterable[_Chunk]) -> Iterator[pa.RecordBatch]:
        """Yield the sentinels in text order, then the LMS suffixes in sorted order."""
        store = self._store
        lms_handles = []
        code_handles = []
        substring_spills = []
        counts = []
        for chunk in chunks:
            seeds = self._cut(*chunk)
            is_end = seeds["symbol"].to_numpy() == _END
            yield self._in_order(seeds.filter(is_end))
            if len(lms_rows := np.flatnonzero(~is_end)):
                encoded = seeds["stretch"].take(lms_rows + 1).dictionary_encode()
                freqs = np.bincount(encoded.indices.to_numpy())
                entries = {
                    "chunk": np.full(len(freqs), len(counts)),
                    "code": np.arange(len(freqs)),
                }
                entries |= {"stretch": encoded.dictionary, "uses": freqs}
                substring_spills.append(
                    (store.put(pa.record_batch(entries)), len(freqs))
                )
                codes = {
                    "code": encoded.indices,
                    "last": is_end[lms_rows + 1].view(np.uint8),
                }
                code_handles.append(store.put(pa.record_batch(codes)))
                lms_handles.append(store.put(seeds.take(lms_rows)))
                counts.append(len(lms_rows))
        if lms_handles:
            reduced = self._reduced_text(code_handles, self._name(substring_spills))
            order = _RecursionLevel(store, self._batch_rows).sort(reduced)
            yield from map(
                self._in_order,
                self._arrange(lms_handles, lengths_to_offsets(counts), order),
            )

    def _cut(self, text: np.ndarray, payload: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Build a seed row for each LMS position and sentinel, with the substring ending there."""
        starts, lengths = find_runs(text)
        is_s_type = np.diff(text[starts], append=_END) > 0
        is_boundary = text == _END
        is_boundary[starts[1:][is_s_type[1:] & ~is_s_type[:-1]]] = True
        ends = np.flatnonzero(is_boundary)
        offsets = np.append(0, ends[:-1] + (text[ends[:-1]] == _END))
        columns = {
            "stretch": substrings(
                text.astype(self.symbol_type), offsets, ends - offsets + 1
            ),
            "place": (ends - offsets).astype(np.int32),
            "symbol": text[ends],
            "seed": np.ones(len(ends), np.int8),
        }
        columns |= {name: values[ends] for name, values in payload.items()}
        return pa.record_batch(
            columns | self._looking_ahead(text, ends, starts, lengths)
        )

    def _name(self, substring_spills: list[tuple[int, int]]) -> SpillingQueue:
        """Assign lexicographic names to each chunk's distinct LMS substrings, queued by chunk.

        A name encodes the number of smaller substrings in the text, which bounds the bucket size.
        """
        names = SpillingQueue(self._store)
        size = self._batch_rows
        total = 0
        for entries in self._sorted_stretches(substring_spills):
            starts, lengths = find_runs(
                entries["stretch"].dictionary_encode().indices.to_numpy()
            )
            bounds = total + lengths_to_offsets(
                np.add.reduceat(entries["uses"].to_numpy(), starts)
            )
            ranks, total = bounds[:-1], bounds[-1]
            needs_own_bucket = np.diff(bounds // size) > 0
            bucket = 2 * (ranks // size) + needs_own_bucket + 1
            name = bucket << _NAME_BITS | ranks % size
            mapping = pa.record_batch(
                {"code": entries["code"], "name": np.repeat(name, lengths)}
            )
            names.push(mapping, entries["chunk"].to_numpy())
        return names

    def _sorted_stretches(
        self, substring_spills: list[tuple[int, int]]
    ) -> Iterator[pa.RecordBatch]:
        """Sort LMS substrings, using MSD radix partitioning until each partition fits in memory.

        A substring sorts after any longer one it is a prefix of, since it ends in an S-type suffix.
        """
        store = self._store
        pending = [(0, substring_spills)]
        while pending:
            pos, partition = pending.pop()
            batches = (store.take(handle) for handle, _ in partition)
            if (
                pos is None
                or sum(num_rows for _, num_rows in partition) <= 4 * self._batch_rows
            ):
                entries = pa.concat_batches(list(batches))
                sort_keys = pc.binary_join_element_wise(
                    entries["stretch"].cast("binary"), b"\xff", b""
                )
                yield entries.take(pc.sort_indices(sort_keys))
                continue
            radix_queue = SpillingQueue(store)
            for entries in batches:
                symbols, offsets = self._symbols(entries)
                buckets = (
                    symbols.take(offsets[:-1] + pos, mode="clip") >> self.bucket_bits
                )
                radix_queue.push(
                    entries, np.where(pos < np.diff(offsets), buckets, [_LAST_BUCKET])
                )
            partitions = []
            for bucket, popped in groupby(
                radix_queue.drain(self._batch_rows), itemgetter(0)
            ):
                partition = [
                    (store.put(entries), len(entries)) for _, entries in popped
                ]
                partitions.append(
                    (None if bucket == _LAST_BUCKET else pos + 1, partition)
                )
            pending += reversed(partitions)

    def _reduced_text(
        self, code_handles: list[int], names: SpillingQueue
    ) -> Iterator[_Chunk]:
        """Yield the strings as sequences of LMS substring names, addressed by LMS index."""

        def resolve_names(handle: int, mapping: pa.RecordBatch) -> pa.RecordBatch:
            codes = self._store.take(handle)
            return _with_columns(
                codes, name=mapping.sort_by("code")["name"].take(codes["code"])
            )

        batches = map(resolve_names, code_handles, map(itemgetter(1), names.drain()))
        offset = 0
        for batch in map(
            pa.concat_batches, batch_by_size(batches, 2 * self._batch_rows)
        ):
            ends = np.flatnonzero(batch["last"].to_numpy()) + 1
            addresses = np.insert(offset + np.arange(len(batch)), ends, offset + ends)
            yield np.insert(batch["name"].to_numpy(), ends, _END), {
                "address": addresses
            }
            offset += len(batch)

    def _arrange(
        self,
        lms_handles: list[int],
        offsets: np.ndarray,
        order: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Join ranks to the LMS suffixes chunk by chunk, then yield the suffixes in rank order."""
        rank_queue = SpillingQueue(self._store)
        remaining = offsets[-1]
        addresses = (suffixes["address"].to_numpy() for suffixes in order)
        for indices in map(np.concatenate, batch_by_size(addresses, self._batch_rows)):
            ranked = {
                "number": indices,
                "rank": remaining - 1 - np.arange(len(indices)),
            }
            rank_queue.push(
                pa.record_batch(ranked), np.searchsorted(offsets, indices, "right") - 1
            )
            remaining -= len(indices)

        seed_queue = SpillingQueue(self._store)
        for chunk, ranked in rank_queue.drain():
            rank = ranked["rank"].to_numpy()[
                _invert_permutation(ranked["number"].to_numpy() - offsets[chunk])
            ]
            seeds = _with_columns(
                self._store.take(lms_handles[chunk]), rank=rank % self._batch_rows
            )
            seed_queue.push(seeds, rank // self._batch_rows)
        for _, seeds in seed_queue.drain():
            yield seeds.drop_columns("rank").take(
                _invert_permutation(seeds["rank"].to_numpy())
            )

    def _sweep(self, queue: SpillingQueue, direction: int) -> Iterator[pa.RecordBatch]:
        """Run one induction pass: pop suffixes in order and push predecessors due later in it."""
        for _, suffixes in queue.drain(self._batch_rows):
            suffixes, prev_symbols, inducing_rows = self._settle(suffixes, direction)
            yield suffixes
            if len(inducing_rows):
                induced = self._induce(suffixes, prev_symbols, inducing_rows)
                queue.push(induced, self._priorities(induced, direction))

    def _settle(self, suffixes: pa.RecordBatch, direction: int) -> tuple:
        """Sort a batch together with the predecessors it induces within its own bucket.

        Return the sorted batch, each row's preceding symbol, and the rows that have yet to induce.
        """
        symbols, offsets = self._symbols(suffixes)
        positions = suffixes["place"].to_numpy()
        is_seed = suffixes["seed"].to_numpy()
        starts = offsets[:-1] + positions

        def can_induce(rows: np.ndarray | slice, lag: np.ndarray | int) -> np.ndarray:
            """Check which rows induce their predecessor in this pass.

            A predecessor with an equal symbol has the same type; seeds have the other pass's type.
            """
            indices = starts[rows] - lag
            delta = direction * (symbols[indices - 1] - symbols[indices])
            return (lag < positions[rows]) & (delta >= is_seed[rows] * (lag == 0))

        bucket = symbols[starts[0]] >> self.bucket_bits
        if not self._is_mixed(bucket):
            return (
                suffixes,
                symbols[starts - 1],
                np.flatnonzero(can_induce(slice(None), 0)),
            )

        active = np.arange(len(suffixes))
        steps = np.zeros(len(suffixes), np.int32)
        while len(active):
            in_bucket = (
                symbols[starts[active] - steps[active] - 1] >> self.bucket_bits
                == bucket
            )
            active = active[in_bucket & can_induce(active, steps[active])]
            steps[active] += 1
        rows, lag = segment_ids(steps + 1), concat_ranges(0, steps + 1)
        # Tie-break equal symbols: previously queued rows, then rows induced here, then seeds.
        priority = np.where(lag > 0, 1, 2 * is_seed[rows])
        order = _order_by_successors(
            3 * direction * symbols[starts[rows] - lag] + priority, lag
        )
        rows, lag = rows[order], lag[order]
        indices = starts[rows] - lag
        ordered = _with_columns(
            _preceding_suffixes(suffixes, rows, lag, symbols[indices]),
            seed=priority[order] // 2,
        )
        return (
            ordered,
            symbols[indices - 1],
            np.flatnonzero(can_induce(rows, lag) & (lag == steps[rows])),
        )

    def _induce(
        self, suffixes: pa.RecordBatch, prev_symbols: np.ndarray, rows: np.ndarray
    ):
        return _preceding_suffixes(suffixes, rows, 1, prev_symbols[rows])

    def _backwards(self, handles: list[int]) -> Iterator[pa.RecordBatch]:
        for batches in batch_by_size(
            map(self._store.take, reversed(handles)), self._batch_rows
        ):
            batch = pa.concat_batches(batches[::-1])
            yield batch.take(np.arange(len(batch))[::-1])

    def _priorities(self, suffixes: pa.RecordBatch, direction: int) -> np.ndarray:
        buckets = suffixes["symbol"].to_numpy().astype(np.int64) >> self.bucket_bits
        is_deferred = np.where(self._is_mixed(buckets), 0, suffixes["seed"].to_numpy())
        return (
            2 * (buckets if direction == _RISING else _LAST_BUCKET - buckets)
            + is_deferred
        )

    def _symbols(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten(batch["stretch"])
        dtype = self.symbol_type
        return (
            data.view(dtype).astype(dtype.newbyteorder("=")),
            offsets // dtype.itemsize,
        )

    def _is_mixed(self, buckets: np.ndarray | int) -> np.ndarray | bool:
        return buckets & 1 == 1

    def _looking_ahead(self, text, positions, run_starts, run_lengths) -> dict:
        return {}

    def _in_order(self, seeds: pa.RecordBatch) -> pa.RecordBatch:
        return seeds


class _ByteLevel(_RecursionLevel):
    """The top recursion level, which uses one bucket per byte value and also induces LCP values.

    Rows also have ``common`` (the LCP) and ``repeats`` (the run length of the first symbol). The
    LCP of two suffixes induced consecutively into a bucket is one more than the range minimum of
    ``common`` between their successors. Initial values come from comparing adjacent sorted LMS
    suffixes on the ``depth`` lookahead bytes stored in ``ahead``.
    """

    symbol_type = np.dtype(">i2")
    bucket_bits = 0

    def __init__(self, store: SpillStore, batch_rows: int, depth: int):
        super().__init__(store, batch_rows)
        self._depth = depth
        self._last_valley = np.zeros((1, depth), np.uint8), np.zeros(1, np.int16)
        self._last_suffix = _END, 0, 0
        # For each symbol, the minimum LCP since a suffix was last induced into its bucket.
        self._least_since = self._least_before = np.zeros(257, np.int16)

    def _is_mixed(self, buckets: np.ndarray | int) -> bool:
        return False

    def _capped(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths, self._depth).astype(np.int16)

    def _looking_ahead(self, text, positions, run_starts, run_lengths) -> dict:
        data = np.pad((text - 1).astype(np.uint8), (0, self._depth))
        lookahead = sliding_window_view(data, self._depth)[positions]
        is_end = text[positions] == _END
        next_ends = positions[is_end][np.cumsum(is_end) - is_end]
        dtype = pa.binary(self._depth)
        return {
            "repeats": np.repeat(self._capped(run_lengths), run_lengths)[positions],
            "common": self._capped(next_ends - positions),
            "ahead": pa.Array.from_buffers(
                dtype, len(positions), [None, pa.py_buffer(lookahead)]
            ),
        }

    def _in_order(self, seeds: pa.RecordBatch) -> pa.RecordBatch:
        """Replace the suffix length in ``common`` with the LCP against the previous seed."""
        lookahead = np.vstack(
            [self._last_valley[0], flatten(seeds["ahead"])[0].reshape(len(seeds), -1)]
        )
        lengths = np.append(self._last_valley[1], seeds["common"].to_numpy())
        self._last_valley = lookahead[-1:].copy(), lengths[-1:]
        differs = lookahead[1:] != lookahead[:-1]
        first_diff = differs.argmax(axis=1)
        match_length = np.where(
            differs[np.arange(len(seeds)), first_diff], first_diff, self._depth
        )
        lcp = np.minimum(
            self._capped(match_length), np.minimum(lengths[1:], lengths[:-1])
        )
        return _with_columns(seeds.drop_columns("ahead"), common=lcp)

    def _settle(self, suffixes: pa.RecordBatch, direction: int) -> tuple:
        """Set the LCP at the start of a bucket and at its L-type/S-type boundary."""
        symbol = suffixes["symbol"][0].as_py()
        seed = suffixes["seed"][0].as_py()
        run_lengths = suffixes["repeats"].to_numpy()
        lcp = suffixes["common"].to_numpy().copy()
        last_symbol, last_seed, last_run_length = self._last_suffix
        if direction * symbol != last_symbol:
            lcp[0] = 0
        elif seed != last_seed:
            lcp[0] = min(run_lengths[0], last_run_length)
        self._last_suffix = direction * symbol, seed, run_lengths[-1]
        return super()._settle(_with_columns(suffixes, common=lcp), direction)

    def _sweep(self, queue: SpillingQueue, direction: int) -> Iterator[pa.RecordBatch]:
        for suffixes in super()._sweep(queue, direction):
            self._least_before = self._least_since
            self._least_since = np.minimum(
                self._least_since, suffixes["common"].to_numpy().min()
            )
            yield suffixes

    def _induce(
        self, suffixes: pa.RecordBatch, prev_symbols: np.ndarray, rows: np.ndarray
    ):
        rows = rows[stable_argsort(prev_symbols[rows])]
        symbols = prev_symbols[rows]
        run_starts, run_lengths = find_runs(symbols)
        run_ends = run_starts + run_lengths - 1

        lcp = np.append(suffixes["common"].to_numpy(), np.int16(self._depth))
        min_lcp = np.roll(np.minimum.reduceat(lcp, rows + 1), 1)
        prefix_min = np.minimum.accumulate(lcp)[rows[run_starts]]
        min_lcp[run_starts] = np.minimum(
            self._least_before[symbols[run_starts]], prefix_min
        )
        suffix_min = np.minimum.accumulate(lcp[::-1])[::-1]
        self._least_since[symbols[run_ends]] = suffix_min[rows[run_ends] + 1]

        repeats = suffixes["repeats"].to_numpy()[rows] * (
            symbols == suffixes["symbol"][0].as_py()
        )
        induced = super()._induce(suffixes, prev_symbols, rows)
        return _with_columns(
            induced, common=self._capped(min_lcp + 1), repeats=self._capped(repeats + 1)
        )

    def _backwards(self, handles: list[int]) -> Iterator[pa.RecordBatch]:
        """Yield rows in reverse, shifting LCPs by one so each still refers to the previous row."""
        carry = np.zeros(1, np.int16)
        for batch in super()._backwards(handles):
            lcp = np.append(carry, batch["common"].to_numpy())
            carry = lcp[-1:]
            yield _with_columns(batch, common=lcp[:-1])


def _preceding_suffixes(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    lag: np.ndarray | int,
    symbols: np.ndarray,
) -> pa.RecordBatch:
    """Return the suffixes that start ``lag`` positions before those in ``rows``."""
    selected = suffixes.take(rows)
    return _with_columns(
        selected,
        place=(selected["place"].to_numpy() - lag).astype(np.int32, copy=False),
        address=selected["address"].to_numpy() - lag,
        symbol=symbols,
        seed=np.zeros(len(rows), np.int8),
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _order_by_successors(keys: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Return a stable argsort by key. Rows with ``lag > 0`` break ties by the prior row's rank."""
    order = np.argsort(keys, kind="stable")
    ranks = _invert_permutation(order)
    induced = np.flatnonzero(lag)
    positions = np.sort(ranks[induced])
    ranks[induced] = np.searchsorted(keys[order], keys[induced])
    for level in range(int(lag.max()).bit_length()):
        pairs = (
            ranks[induced] * len(keys)
            + ranks[induced - np.minimum(lag[induced], 1 << level)]
        )
        _, group_ids, group_sizes = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        ranks[induced] = positions[lengths_to_offsets(group_sizes)[group_ids]]
    return _invert_permutation(ranks)
