"""Read the drop folder as a DataFrame of files: ``src_file``, ``arrived_at`` and ``file_text``.

The rest of the library accepts such a DataFrame from any source. ``file_text`` may be decoded
text or, as here, raw bytes in the encoding given by the XML declaration. Files that are too large
for a single value, or that Spark's readers skip as hidden, have a ``uri`` instead of their text
and are read in byte ranges.
"""

import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import build_stream_options

# File naming conventions of the feed.
SALES_FILE_PATTERN = r"pharmaSalesTxn.*\.xml"
ROSTER_FILE = "pharmaReps.xml"

WHOLE_FILE_BYTES_SETTING = "spark.tallyhouse.xml.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 256 * 1024 * 1024

# Metadata key on the ``src_file`` column that holds the location of a folder-backed stream.
STREAMED_FOLDER = "drop_folder"

_DIGEST_BLOCK_BYTES = 32 * 1024 * 1024
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def filter_sales_files(
    files_df: DataFrame, pattern: str = SALES_FILE_PATTERN
) -> DataFrame:
    """Return top-level files whose name contains a case-sensitive match of ``pattern``."""
    file_name = F.col("src_file")
    return files_df.filter(file_name.rlike(pattern) & ~file_name.contains("/"))


def with_size(files_df: DataFrame) -> DataFrame:
    """Add a ``size_bytes`` column unless the file listing already provides one."""
    if "size_bytes" in files_df.columns:
        return files_df
    return files_df.selectExpr(
        "*", "CAST(octet_length(file_text) AS BIGINT) AS size_bytes"
    )


def open_in_task(uri: str) -> pa.NativeFile:
    """Open a file with PyArrow, since Spark's readers cannot read byte ranges or hidden files."""
    filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)


def compute_text_digests(files_df: DataFrame) -> DataFrame:
    """Return ``src_file``, ``arrived_at`` and a content hash, ``text_digest``, for each file.

    It is a hash of the hashes of fixed-size blocks, so it does not depend on how a file is read.
    """
    offsets_expr = f"sequence(0L, greatest(size_bytes - 1, 0), {_DIGEST_BLOCK_BYTES})"
    block_expr = (
        f"substr(CAST(file_text AS BINARY), int(start) + 1, {_DIGEST_BLOCK_BYTES})"
    )
    digest_template = "sha2(array_join({}, ''), 256) AS text_digest"
    inline_df = with_size(
        files_df.filter("uri IS NULL") if "uri" in files_df.columns else files_df
    )
    inline_digests = digest_template.format(
        f"transform({offsets_expr}, start -> sha2({block_expr}, 256))"
    )
    inline_digests = inline_df.selectExpr("src_file", "arrived_at", inline_digests)
    if "uri" not in files_df.columns:
        return inline_digests

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            with open_in_task(row["uri"][0].as_py()) as file:
                content = file.read_at(_DIGEST_BLOCK_BYTES, row["start"][0].as_py())
            yield row.append_column(
                "digest", pa.array([hashlib.sha256(content).hexdigest()])
            )

    blocks_df = files_df.filter("uri IS NOT NULL")
    blocks_df = blocks_df.selectExpr(
        "src_file", "arrived_at", "uri", f"explode({offsets_expr}) AS start"
    )
    blocks_df = blocks_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "uri", "start"
    )
    hashed_df = blocks_df.mapInArrow(
        hash_blocks, f"{blocks_df.schema.toDDL()}, digest STRING"
    )
    digest_expr = digest_template.format(
        "sort_array(collect_list(struct(start, digest))).digest"
    )
    return inline_digests.union(
        hashed_df.groupBy("src_file", "arrived_at").agg(F.expr(digest_expr))
    )


def read_drop_folder(spark: SparkSession, location: str) -> DataFrame:
    """Return the files in ``location``. File content is read only when a job needs it."""
    scan_df = _scan_binary_files(spark, location)
    files_df = _to_file_rows(scan_df, Folder(spark, location).depth())
    return with_hidden_and_empty_files(files_df, location, scan_df)


def with_hidden_and_empty_files(
    files_df: DataFrame, location: str, scan_df: DataFrame | None = None
) -> DataFrame:
    """Add the files that Spark skips: empty files and those whose names start with '_' or '.'."""
    spark = files_df.sparkSession
    folder = Folder(spark, location)
    scan_df = scan_df or _scan_binary_files(spark, location)
    if len(uris := scan_df._jdf.inputFiles()) > scan_df.count():
        listing_df = _from_java_strings(spark, uris).selectExpr(
            _relative_path_expr("value", folder.depth())
        )
        empty_files_df = stage(
            listing_df.join(
                _to_file_rows(scan_df, folder.depth()), "src_file", "left_anti"
            ),
            "empty",
        )
        empty_files_df = empty_files_df.selectExpr(
            "src_file", "0L AS size_bytes", "X'' AS file_text"
        )
        files_df = files_df.unionByName(empty_files_df, allowMissingColumns=True)
    if hidden_files := list(folder.files("[._]*")):
        hidden_rows = [
            (*file, quote(f"{folder.location}/{file.name}", safe=":/@"))
            for file in hidden_files
        ]
        schema = "src_file STRING, size_bytes BIGINT, modified BIGINT, uri STRING"
        listing_df = spark.createDataFrame(hidden_rows, schema).selectExpr(
            "* EXCEPT (modified)", _arrived_at_expr("timestamp_millis(modified)")
        )
        files_df = files_df.unionByName(listing_df, allowMissingColumns=True)
    return files_df


def stream_drop_folder(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files visible to Spark as they arrive. Producers must move them in fully written."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, **build_stream_options(files_per_batch)
    )
    files_df = _to_file_rows(reader.load(location), Folder(spark, location).depth())
    return files_df.withMetadata("src_file", {STREAMED_FOLDER: str(location)})


def _scan_binary_files(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )


def _arrived_at_expr(modified_expr: str) -> str:
    return (
        f"convert_timezone('UTC', CAST({modified_expr} AS TIMESTAMP_NTZ)) AS arrived_at"
    )


def _from_java_strings(spark: SparkSession, java_strings) -> DataFrame:
    """Build a ``value`` column in the JVM, to avoid pulling up to millions of strings into Python."""
    jvm = spark._jvm
    values = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(java_strings)
    dataset = spark._jsparkSession.createDataset(
        values, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark)


def _relative_path_expr(uri_col: str, depth: int) -> str:
    path_expr = f"url_decode(replace(parse_url({uri_col}, 'PATH'), '+', '%2B'))"
    return f"element_at(split({path_expr}, '/', {depth + 2}), -1) AS src_file"


def _to_file_rows(scan_df: DataFrame, depth: int) -> DataFrame:
    max_bytes = int(
        scan_df.sparkSession.conf.get(
            WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES)
        )
    )
    # Taking name and size from _metadata lets filters on them prune files without opening them.
    metadata_exprs = [
        _relative_path_expr("_metadata.file_path", depth),
        _arrived_at_expr("modificationTime"),
        "_metadata.file_size AS size_bytes",
    ]
    inline_df = scan_df.selectExpr(*metadata_exprs, "content AS file_text").filter(
        f"size_bytes <= {max_bytes}"
    )
    oversized_df = scan_df.selectExpr(
        *metadata_exprs, "_metadata.file_path AS uri"
    ).filter(f"size_bytes > {max_bytes}")
    return inline_df.unionByName(oversized_df, allowMissingColumns=True)
