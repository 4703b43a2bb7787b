"""Remove passages that already occur in an earlier document, using suffix arrays.

A suffix array only finds duplicates within its own text, and the corpus does not fit in one task.
The corpus is therefore sharded so that identical windows always land in the same shard:

1. Group documents into blocks of a few megabytes and list the anchors of each block.
2. Group by anchor and assign a shard to each anchor that occurs in multiple documents. Windows of
   the remaining anchors occur in only one document and are filtered out.
3. Shuffle the text of each block's assigned windows to their shards.
4. Build a suffix array over each shard's distinct text fragments by external induced sorting.
   Suffixes that share a window-length prefix are adjacent; mark all of them except those in the
   earliest document. Also mark the later duplicates of each fragment.
5. Shuffle the markers back to their blocks and remove the marked bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.anchors import AnchorRuns, anchor_windows, find_first_occurrences
from tallyhouse.llm.arrays import (
    to_list_array,
    to_binary_array,
    flatten,
    batch_by_size,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
    substrings,
)
from tallyhouse.llm.frames import split_batches, text_or_empty
from tallyhouse.llm.scattering import assign_shuffle_keys
from tallyhouse.llm.spilling import SpillStore
from tallyhouse.llm.suffix_sorting import sort_suffixes
from tallyhouse.sources.scratch import new_scratch_path

# Rare anchors are partitioned by the text region of their first occurrence, so a duplicated
# passage is shuffled as one fragment. To avoid skew, frequent anchors are partitioned by anchor
# hash, and extremely frequent ones by the hash of each individual window.
_REGION_BYTES = 4096
_FREQUENT_WINDOWS = 1 << 12
_CROWDED_WINDOWS = 1 << 19
_BY_ANCHOR, _BY_WINDOW = -1, -2

_LAST_ID = 2**63 - 1
_OFFSET_BITS = 32
_MARKS_AT_ONCE = 1 << 22
_SORTED_CHUNK_BYTES = 1 << 18
_COMPARED_BYTES = 1 << 24

_LISTED = "bucket INT, block INT, anchors ARRAY<INT>, regions ARRAY<SMALLINT>, windows ARRAY<INT>"
_ASSIGNED = "block INT, bucket INT, anchors ARRAY<INT>, shards ARRAY<INT>"
# A marker covers a run of windows. If ``like`` is set, each window is marked only if the
# corresponding window in the run starting at ``like`` is marked.
_MARKS = "block INT, start BIGINT, windows BIGINT, like BIGINT"
_PIECES = f"{_MARKS}, shard INT, label BIGINT, text BINARY"
_CUTS = "removed_spans ARRAY<STRUCT<start: BIGINT, length: BIGINT>>, kept_bytes BINARY"


def find_repeated_passages(
    docs: DataFrame,
    window_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = 4 * 1024**2,
    memory_bytes: int = 192 * 1024**2,
) -> DataFrame:
    """Add ``removed_spans`` (maximal runs of duplicate bytes) and ``kept_bytes`` (the remainder).

    A byte of UTF-8 text is a duplicate if it lies in a window of ``window_bytes`` that also occurs
    in a document with a smaller ``doc_id``. Windows never cross document boundaries and are matched
    against the original input. With ``whole_characters``, removing any byte of a character removes
    the whole character.

    Null, empty and short texts are unchanged, and repeats within a single text are ignored. Rows
    with equal ids are not deduplicated against each other, and null ids sort last. A shard whose
    tuples exceed ``memory_bytes`` spills them to the cluster's shared scratch directory.
    """
    if not 2 <= window_bytes < 2**15 - 1:
        raise ValueError("A window has from 2 to 32,766 bytes.")
    spark, (keyed_df, sizes_df) = docs.sparkSession, assign_shuffle_keys(docs)
    total_bytes = sizes_df.agg(F.sum(F.col("size") + 16)).first()[0] or 0
    num_partitions = max(
        total_bytes // block_bytes + 1, spark.sparkContext.defaultParallelism
    )
    job = _SubstringDedupJob(
        window_bytes,
        whole_characters,
        num_partitions,
        memory_bytes,
        new_scratch_path(spark, "spill"),
    )

    result_schema = StructType.fromDDL(_CUTS)
    passthrough = (
        F.col("row").withField("_no_text", F.isnull("row.text")).dropFields("text")
    )
    # All three passes group this same DataFrame, so Spark shuffles it only once.
    blocks_df = keyed_df.select(
        F.pmod("scatter", F.lit(num_partitions)).cast("int").alias("block"),
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_LAST_ID)).alias("label"),
        text_or_empty("row.text").cast("binary").alias("text"),
        passthrough.alias("others"),
    )
    result_df = job.run(
        blocks_df,
        StructType(
            [blocks_df.schema["others"], blocks_df.schema["text"], *result_schema]
        ),
    )

    original_text = F.when(~F.col("others._no_text"), F.col("text").cast("string"))
    retained_names = [
        name for name in docs.columns if name.lower() not in result_schema.names
    ]
    columns = [
        (original_text if n.lower() == "text" else F.col("others")[n]).alias(n)
        for n in retained_names
    ]
    return result_df.select(*columns, *result_schema.names)


def remove_repeated_passages(docs: DataFrame, window_bytes: int = 50) -> DataFrame:
    """Remove duplicate passages from ``text`` and recompute ``n_chars`` if present.

    Documents reduced to whitespace are dropped. Documents with nothing removed are returned
    unchanged, even if their text is null or empty.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    spans_df = find_repeated_passages(nested_df, window_bytes, whole_characters=True)
    is_unchanged = F.size("removed_spans") == 0
    text = F.when(is_unchanged, F.col("text")).otherwise(
        F.col("kept_bytes").cast("string")
    )
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            length
        )
    columns = [
        updates.get(name.lower(), F.col("row")[name]).alias(name)
        for name in docs.columns
    ]
    return spans_df.filter(is_unchanged | text.rlike(r"\S")).select(*columns)


def find_repeat_occurrences(
    suffixes: Iterable[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    """Yield the addresses of suffixes whose first ``length`` bytes also occur with a lower label.

    A group of matching suffixes can span many batches. Only the rows with the group's lowest label
    so far are carried over to the next batch.
    """
    addresses = labels = np.empty(0, np.int64)
    for batch in map(pa.concat_batches, batch_by_size(suffixes, 1 << 16)):
        is_group_start = np.append(
            np.zeros(len(labels), bool), batch["common"].to_numpy() < length
        )
        is_group_start[0] = True
        addresses = np.append(addresses, batch["address"].to_numpy())
        labels = np.append(labels, batch["label"].to_numpy())
        starts = np.flatnonzero(is_group_start)
        min_labels = np.repeat(
            np.minimum.reduceat(labels, starts), np.diff(starts, append=len(labels))
        )
        is_duplicate = labels > min_labels
        yield addresses[is_duplicate]
        carryover_idx = starts[-1] + np.flatnonzero(~is_duplicate[starts[-1] :])
        addresses = addresses[carryover_idx]
        labels = labels[carryover_idx]


class _TextBlock:
    """The concatenated texts of a block, sorted so that every pass sees the same order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("label", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten(self.rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def labels_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["label"].to_numpy()[self.rows_at(positions)]


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The five-step deduplication pipeline, with ``parts`` each of blocks, buckets and shards."""

    window_bytes: int
    whole_characters: bool
    parts: int
    memory_bytes: int
    spill_location: str

    def run(self, blocks_df: DataFrame, schema: StructType) -> DataFrame:
        """Run the pipeline on ``blocks_df``.

        The steps are wrapped because Spark infers a UDF's type from its signature and does not
        accept bound methods.
        """

        def mark_repeats(
            fragments: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return self.mark_repeats(fragments)

        by_block = blocks_df.groupBy("block")
        anchors_df = by_block.applyInArrow(
            lambda rows: self.list_anchors(rows), _LISTED
        )
        by_bucket = anchors_df.groupBy("bucket")
        assignments_df = by_bucket.applyInArrow(
            lambda rows: self.assign_shards(rows), _ASSIGNED
        )
        with_shards = by_block.cogroup(assignments_df.groupBy("block"))
        fragments_df = with_shards.applyInArrow(
            lambda rows, assignments: self.send_pieces(rows, assignments), _PIECES
        )
        markers_df = fragments_df.groupBy("shard").applyInArrow(mark_repeats, _MARKS)
        with_markers = by_block.cogroup(markers_df.groupBy("block"))
        return with_markers.applyInArrow(
            lambda rows, markers: self.cut_marked(rows, markers), schema
        )

    def _part_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.parts) >> 32).view(np.int64)

    def _anchors(self, block: _TextBlock) -> AnchorRuns:
        """Return the block's anchor runs, with each hash reduced to a bucket id and 31 bits.

        Hash collisions only cause extra text to be shuffled.
        """
        runs = anchor_windows(block.data, block.offsets, self.window_bytes)
        anchor_keys = (
            self._part_of(runs.anchors) << 32 | runs.anchors.view(np.int64) & 2**31 - 1
        )
        return runs._replace(anchors=anchor_keys)

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return the block's distinct anchors, grouped by bucket.

        A negative window count flags an anchor that occurs in multiple documents of the block.
        """
        block = _TextBlock(rows)
        runs = self._anchors(block)
        order = np.argsort(runs.anchors)
        group_starts, _ = find_runs(runs.anchors[order])
        anchors = runs.anchors[order[group_starts]]
        first_offsets = np.minimum.reduceat(runs.starts[order], group_starts)
        row_idx = block.rows_at(runs.starts)[order]
        window_counts = np.add.reduceat(runs.windows[order], group_starts)
        window_counts[
            np.minimum.reduceat(row_idx, group_starts)
            < np.maximum.reduceat(row_idx, group_starts)
        ] *= -1

        starts, counts = find_runs(anchors >> 32)
        return pa.table(
            {
                "bucket": (anchors[starts] >> 32).astype(np.int32),
                "block": np.full(len(starts), block.number, np.int32),
                "anchors": to_list_array(anchors.astype(np.int32), counts),
                "regions": to_list_array(
                    (first_offsets // _REGION_BYTES).astype(np.int16), counts
                ),
                "windows": to_list_array(window_counts.astype(np.int32), counts),
            }
        )

    def assign_shards(self, listed: pa.Table) -> pa.Table:
        blocks, anchors, regions, window_counts = _explode_lists(
            listed, "block", "anchors", "regions", "windows"
        )
        order = np.argsort(anchors)
        group_starts, counts = find_runs(anchors[order])
        is_shared = (counts > 1) | (window_counts[order[group_starts]] < 0)
        shared_idx = order[np.repeat(is_shared, counts)]
        counts = counts[is_shared]

        group_starts = lengths_to_offsets(counts)[:-1]
        total_windows = np.add.reduceat(
            np.abs(window_counts[shared_idx]).astype(np.int64), group_starts
        )
        region_keys = blocks[shared_idx].astype(np.int64) << 16 | regions[
            shared_idx
        ].view(np.uint16)
        shards = self._part_of(mix64(np.minimum.reduceat(region_keys, group_starts)))
        shards[total_windows > _FREQUENT_WINDOWS] = _BY_ANCHOR
        shards[total_windows > _CROWDED_WINDOWS] = _BY_WINDOW

        order = stable_argsort(blocks[shared_idx])
        shared_idx = shared_idx[order]
        shards = np.repeat(shards, counts)[order]
        starts, counts = find_runs(blocks[shared_idx])
        return pa.table(
            {
                "block": blocks[shared_idx[starts]],
                "bucket": np.full(len(starts), listed["bucket"][0].as_py(), np.int32),
                "anchors": to_list_array(anchors[shared_idx], counts),
                "shards": to_list_array(shards.astype(np.int32), counts),
            }
        )

    def send_pieces(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return a text fragment for each run of windows assigned to the same shard.

        Frequent windows are deduplicated within the block, so only the first occurrence's text is
        shuffled. The rest are emitted directly as markers: unconditional in later documents, and
        conditional on the first occurrence being marked when they are in the same document.
        """
        block = _TextBlock(rows)
        starts, shards, frequent_idx = self._assigned_windows(block, assignments)
        first_starts, hashes = find_first_occurrences(
            block.data, starts[frequent_idx], self.window_bytes
        )
        by_window = shards[frequent_idx] == _BY_WINDOW
        shards[frequent_idx[by_window]] = self._part_of(hashes[by_window])

        is_duplicate = first_starts != starts[frequent_idx]
        dup_starts = starts[frequent_idx[is_duplicate]]
        first_starts = first_starts[is_duplicate]
        distances = (dup_starts - first_starts) * (
            block.labels_at(dup_starts) == block.labels_at(first_starts)
        )
        run_starts, counts = find_runs(
            dup_starts - np.arange(len(dup_starts)), distances
        )
        dup_starts = dup_starts[run_starts]
        distances = distances[run_starts]
        markers = _build_markers(
            block.number,
            dup_starts,
            counts,
            pa.array(dup_starts - distances, mask=distances == 0),
        )
        markers["shard"] = np.full(len(dup_starts), block.number, np.int32)

        starts = np.delete(starts, frequent_idx[is_duplicate])
        shards = np.delete(shards, frequent_idx[is_duplicate])
        run_starts, counts = find_runs(starts - np.arange(len(starts)), shards)
        starts = starts[run_starts]
        fragments = _build_markers(block.number, starts, counts) | {
            "shard": shards[run_starts],
            "label": block.labels_at(starts),
            "text": substrings(block.data, starts, counts + self.window_bytes - 1).cast(
                "binary"
            ),
        }
        return pa.concat_tables(
            [pa.table(fragments), pa.table(markers)], promote_options="default"
        )

    def _assigned_windows(
        self, block: _TextBlock, assignments: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return each assigned window's start and shard, plus the indices of frequent windows."""
        buckets, anchors, shards = _explode_lists(
            assignments, "bucket", "anchors", "shards"
        )
        runs = self._anchors(block)
        match_idx = pc.index_in(
            runs.anchors, pa.array(buckets.astype(np.int64) << 32 | anchors)
        )
        runs = AnchorRuns(
            *(column[match_idx.is_valid().to_numpy(False)] for column in runs)
        )
        routes = shards[match_idx.drop_null().to_numpy()]
        shards = np.where(routes == _BY_ANCHOR, runs.anchors >> 32, routes)
        return (
            concat_ranges(runs.starts, runs.windows),
            np.repeat(shards.astype(np.int32), runs.windows),
            np.flatnonzero(np.repeat(routes < 0, runs.windows)),
        )

    def mark_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with SpillStore(self.spill_location, self.memory_bytes) as store:
            marker_handles = []

            def deduplicate_fragments() -> Iterator[pa.RecordBatch]:
                for batch_group in batch_by_size(
                    batches, _COMPARED_BYTES, lambda batch: batch.nbytes
                ):
                    rows = pa.concat_batches(batch_group)
                    is_first = _first_occurrence_mask(rows)
                    markers = rows.select(["block", "start", "windows", "like"])
                    marker_handles.append(store.put(markers.filter(~is_first)))
                    for fragments in split_batches(
                        [rows.filter(is_first)], "text", _SORTED_CHUNK_BYTES
                    ):
                        yield _with_addresses(fragments)

            suffixes = sort_suffixes(deduplicate_fragments(), store, self.window_bytes)
            for address_chunks in batch_by_size(
                find_repeat_occurrences(suffixes, self.window_bytes), _MARKS_AT_ONCE
            ):
                addresses = np.sort(np.concatenate(address_chunks))
                run_starts, counts = find_runs(addresses - np.arange(len(addresses)))
                yield pa.record_batch(
                    _build_markers(
                        *divmod(addresses[run_starts], 1 << _OFFSET_BITS), counts
                    )
                )
            yield from map(store.take, marker_handles)

    def cut_marked(self, rows: pa.Table, markers: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        starts = markers["start"].to_numpy()
        counts = markers["windows"].to_numpy()
        ref_starts = markers["like"].fill_null(-1).to_numpy()
        is_unconditional = ref_starts < 0
        is_marked = np.zeros(len(block.data), bool)
        is_marked[concat_ranges(starts[is_unconditional], counts[is_unconditional])] = (
            True
        )
        starts = starts[~is_unconditional]
        counts = counts[~is_unconditional]
        ref_starts = ref_starts[~is_unconditional]
        is_marked[concat_ranges(starts, counts)] = is_marked[
            concat_ranges(ref_starts, counts)
        ]

        starts, ends, row_idx = self._covered_spans(block, is_marked)
        spans = {"start": starts - block.offsets[row_idx], "length": ends - starts}
        span_counts = np.bincount(row_idx, minlength=len(block.rows))
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        kept_bytes = block.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_offsets = (
            block.offsets
            - lengths_to_offsets(spans["length"])[lengths_to_offsets(span_counts)]
        )
        return pa.table(
            {
                "others": block.rows["others"],
                "text": block.rows["text"],
                "removed_spans": to_list_array(
                    pa.record_batch(spans).to_struct_array(), span_counts
                ),
                "kept_bytes": to_binary_array(kept_bytes, kept_offsets).cast("binary"),
            }
        )

    def _covered_spans(
        self, block: _TextBlock, is_marked: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and row index of each maximal span covered by marked windows."""
        starts, counts = find_runs(is_marked)
        starts, counts = starts[is_marked[starts]], counts[is_marked[starts]]
        ends = starts + counts + self.window_bytes - 1
        row_idx = block.rows_at(starts)
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        return (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            row_idx[is_span_start],
        )


def _build_markers(
    block, starts: np.ndarray, windows: np.ndarray, like: pa.Array | None = None
) -> dict:
    return {
        "block": np.full(len(starts), block, np.int32),
        "start": starts,
        "windows": windows,
        "like": pa.nulls(len(starts), pa.int64()) if like is None else like,
    }


def _first_occurrence_mask(rows: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the rows whose text is non-null and does not occur with a lower label."""
    codes = rows["text"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    labels = rows["label"].fill_null(_LAST_ID).to_numpy()
    min_labels = np.full(len(rows), _LAST_ID)
    np.minimum.at(min_labels, codes, labels)
    return (labels == min_labels[codes]) & rows["text"].is_valid().to_numpy(False)


def _with_addresses(fragments: pa.RecordBatch) -> pa.RecordBatch:
    blocks = fragments["block"].to_numpy().astype(np.int64)
    starts = fragments["start"].to_numpy()
    return fragments.append_column("address", pa.array(blocks << _OFFSET_BITS | starts))


def _explode_lists(
    table: pa.Table, scalar_col: str, *list_cols: str
) -> list[np.ndarray]:
    """Return ``scalar_col`` repeated per element, then the flattened equal-length ``list_cols``."""
    columns = [table[name].combine_chunks() for name in list_cols]
    row_idx = segment_ids(columns[0].value_lengths().to_numpy())
    return [
        table[scalar_col].to_numpy()[row_idx],
        *(column.flatten().to_numpy() for column in columns),
    ]
