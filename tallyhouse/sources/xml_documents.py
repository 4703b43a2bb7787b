"""Apply an extraction function to XML documents, in parallel within and across files.

Spark's ``from_xml`` is unsuitable here: it accepts trailing content after the root, rejects
documents that declare entities, returns markup as the text of mixed content and does not expose
element order. Instead, tasks receive documents in Arrow batches and parse them with expat.

A single pass over the files parses small documents and splits large ones into chunks, which are
then repartitioned across the cluster. Chunks of very large files are read directly from storage.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup, estimate_size_bytes
from tallyhouse.sources.drop_folder import open_in_task
from tallyhouse.sources.scratch import stage, stage_and_measure
from tallyhouse.sources.xml_cutting import LargeDocument
from tallyhouse.sources.xml_parsing import (
    MalformedDocument,
    intact_part,
    parse_document,
)

CHUNK_BYTES_SETTING = "spark.tallyhouse.xml.pieceBytes"
DEFAULT_CHUNK_BYTES = 2 * 1024 * 1024

_ARROW_TYPES = {"STRING": pa.string(), "BIGINT": pa.int64(), "BINARY": pa.binary()}
_MIN_TASK_BYTES = 256 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024
_ROWS_PER_BATCH = 5_000
_METADATA_COLUMNS = {"src_file": "STRING", "fault": "STRING", "piece": "BIGINT"}
_BYTE_RANGE_COLUMNS = {"uri": "STRING", "start": "BIGINT", "stop": "BIGINT"}


@dataclass(frozen=True)
class ExtractionSpec:
    """Specification of the rows to extract from each document.

    ``read`` maps a root element to tuples of ``columns``, and ``refine`` optionally applies a
    row-wise transformation before staging. For a split document, ``read`` receives one chunk at a
    time, each wrapped in a copy of the root; ``stitch`` then corrects values that depend on other
    chunks. Documents whose root tag is in ``whole_roots`` are never split. With ``salvage``, the
    root's children that end before a malformed document's first parse error are still read.
    """

    read: Callable[[Element], Iterable[tuple]]
    columns: dict[str, str]
    stitch: Callable[[DataFrame], DataFrame]
    whole_roots: Collection[str] = ()
    refine: Callable[[DataFrame], DataFrame] = lambda df: df
    salvage: bool = False


def extract(files_df: DataFrame, spec: ExtractionSpec) -> DataFrame:
    """Parse files eagerly and return ``src_file``, ``fault``, ``piece`` and the extracted columns.

    A malformed document produces one row with the parser's error message in ``fault``.
    """
    spark = files_df.sparkSession
    reader = _DocumentReader(
        spec.read,
        spec.columns,
        int(spark.conf.get(CHUNK_BYTES_SETTING, str(DEFAULT_CHUNK_BYTES))),
        "utf-8" if dict(files_df.dtypes)["file_text"] == "string" else None,
        spec.whole_roots,
        spec.salvage,
    )
    inline_df = (
        files_df.filter("uri IS NULL") if "uri" in files_df.columns else files_df
    )
    inline_df = inline_df.selectExpr("src_file", "CAST(file_text AS BINARY) AS content")
    if "size_bytes" not in files_df.columns:
        inline_df = _repartition_documents(inline_df, estimate_size_bytes(files_df))

    columns = _METADATA_COLUMNS | {"content": "BINARY"} | spec.columns
    first_pass_df = spec.refine(_flat_map(inline_df, reader.read_or_cut, columns))
    first_pass_df, metrics = stage_and_measure(
        first_pass_df, "xml-rows", cut="sum(length(content))"
    )
    result_df = (
        first_pass_df.filter("content IS NULL") if metrics["cut"] else first_pass_df
    )

    def union_parsed_chunks(
        chunks_df: DataFrame, total_bytes: int, read_chunk: Callable
    ) -> DataFrame:
        parsed_df = spec.refine(
            _flat_map(_repartition_chunks(chunks_df, total_bytes), read_chunk, columns)
        )
        merged_df = spec.stitch(stage(parsed_df, "xml-pieces"))
        return result_df.unionByName(merged_df, allowMissingColumns=True)

    if metrics["cut"]:
        chunks_df = first_pass_df.filter("content IS NOT NULL").select(
            "src_file", "piece", "content"
        )
        result_df = union_parsed_chunks(chunks_df, metrics["cut"], reader.read_piece)
    if "uri" in files_df.columns:
        large_files_df = files_df.filter("uri IS NOT NULL").select(
            "src_file", "uri", "size_bytes"
        )
        if total_bytes := large_files_df.agg(F.sum("size_bytes")).first()[0]:
            ranges_df = _compute_byte_ranges(large_files_df, total_bytes, reader)
            chunks_df = ranges_df.filter("fault IS NULL").select(
                "src_file", "piece", *_BYTE_RANGE_COLUMNS
            )
            errors_df = ranges_df.filter("fault IS NOT NULL").select(*_METADATA_COLUMNS)
            result_df = union_parsed_chunks(chunks_df, total_bytes, reader.read_range)
            result_df = result_df.unionByName(errors_df, allowMissingColumns=True)
    return result_df.drop("content")


def renumber_across_chunks(
    df: DataFrame, counter_col: str, *group_cols: str
) -> DataFrame:
    """Offset ``counter_col``, which restarts at 1 in each chunk, to be continuous per document."""
    keys = ["src_file", *group_cols]
    sizes_df = df.groupBy(*keys, "piece").agg(F.max(counter_col).alias("size"))
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy("piece"))
    offsets_df = sizes_df.select(
        *keys, "piece", (running_total - F.col("size")).alias("offset")
    )
    joined_df = lookup(df, stage(offsets_df, "xml-offsets"), [*keys, "piece"], "inner")
    return joined_df.withColumn(counter_col, F.col(counter_col) + F.col("offset")).drop(
        "offset"
    )


@dataclass(frozen=True)
class _DocumentReader:
    """Executor-side XML reader. Each public method maps one input row to zero or more rows."""

    read: Callable[[Element], Iterable[tuple]]
    columns: Collection[str]
    piece_bytes: int
    encoding: str | None
    whole_roots: Collection[str]
    salvage: bool

    def _document(self, file: pa.NativeFile) -> LargeDocument:
        return LargeDocument(file, self.piece_bytes, self.encoding, self.whole_roots)

    def read_or_cut(self, src_file: str, content: bytes) -> Iterator[tuple]:
        null_values = [None] * len(self.columns)
        error = None
        if len(content) > self.piece_bytes:
            document = self._document(pa.BufferReader(content))
            boundaries, error = document.borders()
            for chunk_index, byte_range in enumerate(
                pairwise(boundaries if self.salvage or not error else [])
            ):
                yield src_file, None, chunk_index, document.piece(
                    *byte_range
                ), *null_values
        else:
            try:
                root = parse_document(content, self.encoding)
                yield from ((src_file, None, 0, None, *row) for row in self.read(root))
            except MalformedDocument as exc:
                error = str(exc)
                yield from self.read_piece(src_file, 0, content) if self.salvage else ()
        if error:
            yield src_file, error, 0, None, *null_values

    def read_piece(
        self, src_file: str, chunk_index: int, content: bytes
    ) -> Iterator[tuple]:
        root = (intact_part if self.salvage else parse_document)(content, self.encoding)
        return ((src_file, None, chunk_index, None, *row) for row in self.read(root))

    def check_guess(self, src_file: str, uri: str, chunk_index: int) -> Iterator[tuple]:
        with open_in_task(uri) as file:
            document = self._document(file)
            start = document.guess(chunk_index)
            yield src_file, uri, start, start and document.sound_end(start)

    def settle_borders(
        self, src_file: str, uri: str, valid_ranges: list[list[int]]
    ) -> Iterator[tuple]:
        with open_in_task(uri) as file:
            boundaries, error = self._document(file).borders(dict(valid_ranges).get)
        for chunk_index, byte_range in enumerate(
            pairwise(boundaries if self.salvage or not error else [])
        ):
            yield src_file, None, chunk_index, uri, *byte_range
        if error:
            yield src_file, error, 0, uri, None, None

    def read_range(
        self, src_file: str, chunk_index: int, uri: str, start: int, stop: int
    ) -> Iterator[tuple]:
        with open_in_task(uri) as file:
            return self.read_piece(
                src_file, chunk_index, self._document(file).piece(start, stop)
            )


def _compute_byte_ranges(
    large_files_df: DataFrame, total_bytes: int, reader: _DocumentReader
) -> DataFrame:
    """Validate candidate chunks in parallel, then fix only the invalid ones in one task per file."""
    chunk_indices = F.expr(
        f"explode(sequence(0L, size_bytes DIV {reader.piece_bytes})) AS piece"
    )
    candidates_df = _repartition_chunks(
        large_files_df.select("src_file", "uri", chunk_indices), total_bytes
    )
    checked_df = _flat_map(
        candidates_df, reader.check_guess, {"src_file": "STRING"} | _BYTE_RANGE_COLUMNS
    )
    valid_ranges = F.expr(
        "collect_list(array(start, stop)) FILTER (WHERE stop IS NOT NULL) AS sound"
    )
    per_file_df = checked_df.groupBy("src_file", "uri").agg(valid_ranges)
    return stage(
        _flat_map(
            per_file_df, reader.settle_borders, _METADATA_COLUMNS | _BYTE_RANGE_COLUMNS
        ),
        "xml-ranges",
    )


def _repartition_documents(documents_df: DataFrame, stored_bytes: int) -> DataFrame:
    """Increase parallelism if needed: XML compresses so well that one split can occupy many cores."""
    spark = documents_df.sparkSession
    num_tasks = min(
        spark.sparkContext.defaultParallelism, stored_bytes // _MIN_TASK_BYTES
    )
    num_splits = (
        stored_bytes
        // spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
        + 1
    )
    return (
        documents_df.repartition(num_tasks, "src_file")
        if num_tasks >= 2 * num_splits
        else documents_df
    )


def _repartition_chunks(chunks_df: DataFrame, total_bytes: int) -> DataFrame:
    parallelism = chunks_df.sparkSession.sparkContext.defaultParallelism
    return chunks_df.repartition(
        max(parallelism, total_bytes // _MAX_TASK_BYTES), "src_file", "piece"
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], columns: dict[str, str]
) -> DataFrame:
    """Flat-map each row to tuples of ``columns``. An output row with ``content`` flushes the batch."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    content_index = schema.get_field_index("content")

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for values in (values for batch in batches for values in zip(*batch.columns)):
            for row in func(*(value.as_py() for value in values)):
                buffer.append(row)
                if len(buffer) == _ROWS_PER_BATCH or (
                    content_index >= 0 and row[content_index]
                ):
                    yield pa.record_batch(list(zip(*buffer)), schema=schema)
                    buffer = []
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)

    return df.mapInArrow(
        map_batches, ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
