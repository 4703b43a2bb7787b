import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.spilling import SpillingQueue, SpillStore
from tallyhouse.llm.suffix_sorting import sort_suffixes
from tests.llm.support import generate_text


def build_suffix_batches(texts, store, depth, batch_rows, chunk_size):
    row_ids = np.arange(len(texts))
    columns = {
        "text": pa.array(texts, pa.binary()),
        "address": row_ids << 32,
        "label": -row_ids,
    }
    chunks = (
        pa.record_batch(columns)[n : n + chunk_size] for n in row_ids[::chunk_size]
    )
    return sort_suffixes(chunks, store, depth, batch_rows)


def as_tuples(batch):
    return zip(*batch.to_pydict().values())


def sort_suffixes_brute_force(texts, depth):
    suffixes = [
        (text[n:], row_id, n)
        for row_id, text in enumerate(texts)
        for n in range(len(text))
    ]
    prev_suffix = b""
    for suffix, row_id, start in sorted(suffixes, reverse=True):
        yield row_id << 32 | start, -row_id, len(
            os.path.commonprefix([prev_suffix[:depth], suffix[:depth]])
        )
        prev_suffix = suffix


@settings(max_examples=120)
@given(
    units=st.lists(
        st.lists(st.sampled_from(b"\x00aab\xff"), max_size=30).map(bytes), max_size=5
    ),
    repeats=st.integers(1, 6),
    depth=st.sampled_from([2, 50]),
    batch_rows=st.sampled_from([2, 16, 1000]),
    per_chunk=st.sampled_from([1, 100]),
)
def test_suffix_order_and_lcp_match_brute_force(
    units, repeats, depth, batch_rows, per_chunk
):
    texts = [*units, *(unit * repeats for unit in units), b"".join(units)]
    batches = build_suffix_batches(
        texts, SpillStore("unused", 10**9), depth, batch_rows, per_chunk
    )
    assert [row for batch in batches for row in as_tuples(batch)] == [
        *sort_suffixes_brute_force(texts, depth)
    ]


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    texts = [generate_text(n % 150, 100).encode() for n in range(400)]
    actual, baseline_bytes, peak_bytes = [], pa.total_allocated_bytes(), 0

    class MemoryTrackingStore(SpillStore):
        def put(self, batch):
            nonlocal peak_bytes
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
            return super().put(batch)

    with MemoryTrackingStore(f"file:{tmp_path}/with space", 100_000) as store:
        for batch in build_suffix_batches(texts, store, 50, 2000, 10):
            actual += as_tuples(batch)
    assert actual == list(sort_suffixes_brute_force(texts, 50))
    assert peak_bytes < store.spilled_bytes / 20
    assert list((tmp_path / "with space").iterdir()) == []


def test_queue_pops_by_priority_then_insertion_order(tmp_path):
    rng, pushed, popped = random.Random(1), [], []
    with SpillStore(tmp_path.as_uri(), 2000) as store:
        queue = SpillingQueue(store)

        def push_batch(min_priority):
            priorities = [
                min_priority + rng.randrange(2 ** rng.choice([1, 9, 40]))
                for _ in range(10)
            ]
            seq_nums = np.arange(len(pushed), len(pushed) + 10)
            queue.push(pa.record_batch({"arrival": seq_nums}), np.array(priorities))
            pushed.extend(zip(priorities, seq_nums))

        push_batch(0)
        for priority, batch in queue.drain(3):
            popped += [(priority, seq_num) for seq_num in batch["arrival"].to_pylist()]
            if len(pushed) < 1000:
                push_batch(priority)
    assert store.spilled_bytes and popped == sorted(pushed)
