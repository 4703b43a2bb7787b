"""Read and write web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, so it can be fetched by offset. A shared dictionary at
the start of the archive recovers the compression ratio lost by compressing records individually.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import batch_by_size
from tallyhouse.llm.frames import CHUNK_BYTES, split_batches, digest, text_or_empty
from tallyhouse.llm.warc_format import (
    compress_archive,
    decompress_archive,
    format_record,
    parse_record,
    skippable_header,
)
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import stage

_EXTENSION = ".warc.zst"
# Spark's text writer commits files safely on any storage, but appends a newline to each row.
# This header wraps that byte in a skippable frame, which readers ignore.
_LINE_BREAK_FRAME = skippable_header(1)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 32 * 1024**2,
    level: int = 6,
) -> None:
    """Write one record per row of ``pages`` to ``*.warc.zst`` files in the new directory ``path``.

    The payload is ``html`` in UTF-8, or empty if null. Payloads of at least ``revisit_from_bytes``
    are deduplicated: the page with the largest ``page_id`` becomes a response record and the others
    become revisit records. Null IDs sort lowest, and rows tied for the largest are all responses.
    URLs are percent-encoded as needed for headers; other columns are not archived.

    Archives roll over after about ``archive_bytes`` of records, which bounds a task's memory.
    Files get their extension only after the whole job has committed, so readers never see the
    output of a failed attempt. Empty input produces a directory with no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pack = partial(_pack_archives, date=date, archive_bytes=archive_bytes, level=level)
    archives = _plan_records(pages, revisit_from_bytes).mapInArrow(
        pack, "archive BINARY"
    )
    writer = archives.select(F.col("archive").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(path, compression="none", lineSep="\n")

    folder = Folder(pages.sparkSession, path)
    for file in list(folder.files()):
        if file.name.endswith(".txt") and file.size:
            folder.rename(file.name, file.name.removesuffix(".txt") + _EXTENSION)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.zst`` files in ``path`` into a DataFrame with one row per record.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload, even for a
    revisit, whose ``payload`` is null and whose ``refers_to`` is its response's ``page_id``.
    ``archive``, ``offset`` and ``length`` locate the record's frame. Corrupt records fail the read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_EXTENSION}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _unpack_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _plan_records(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Link each revisit to its ``original``, grouping by digest rather than by full payload."""
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), digest(payload).alias("key")
    )
    duplicates = (
        pages.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_response = F.col("copies").isNull() | F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return lookup(pages, stage(duplicates, "repeated-payloads"), "key").select(
        "page_id",
        "url",
        F.when(is_response, F.col("payload")).alias("payload"),
        F.when(~is_response, F.col("original")).alias("original"),
        F.length("payload").alias("payload_bytes"),
        F.unhex(F.sha1("payload")).alias("sha1"),
    )


def _pack_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for chunk in split_batches(batches, "payload")
        for page in chunk.to_pylist()
    )
    records = (format_record(page, date) for page in pages)
    for archive_records in batch_by_size(records, archive_bytes):
        archive = compress_archive(archive_records, level) + _LINE_BREAK_FRAME
        yield pa.record_batch({"archive": [archive]})


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            frames = decompress_archive(memoryview(content.as_buffer()))
            for chunk in batch_by_size(
                frames, 8 * CHUNK_BYTES, size=lambda frame: len(frame[2])
            ):
                rows = [
                    dict(
                        parse_record(record), archive=path, offset=offset, length=length
                    )
                    for offset, length, record in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
