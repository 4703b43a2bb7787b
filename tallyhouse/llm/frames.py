"""DataFrame helpers for the corpus operators: row keys, derived columns and corpus histograms."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyhouse.llm.arrays import to_list_array, slice_by_size, find_runs

# Text is processed in chunks of this size, so that NumPy's temporaries stay small and in cache.
CHUNK_BYTES = 512 * 1024
_HISTOGRAM_SLICES = 256


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of the value's SHA-256, for use as a grouping or join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to identify a document even if ids are null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), text_or_empty()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_size`` elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for row_slice in slice_by_size(
            length_fn(values).fill_null(0).to_numpy() + 1, chunk_size
        ):
            yield batch[row_slice]


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added_ddl: str,
    compute_fn: Callable[..., Sequence[pa.Array | np.ndarray]],
    chunk_bytes: int = CHUNK_BYTES,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``added_ddl`` by applying ``compute_fn`` to chunks of ``input_cols``.

    Each task gets its own copy of ``compute_fn``, so it can safely keep a cache. The ``dropped``
    columns are not sent back from Python.
    """
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(names) if name not in (*added_schema.names, *dropped)
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    # Use positional column names to avoid ambiguous names and names that need quoting.
    schema = StructType(
        [StructField(f"out{i}", field.dataType) for i, field in enumerate(fields)]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, input_indices[0], chunk_bytes):
            results = compute_fn(*(chunk.column(i) for i in input_indices))
            results = pa.record_batch(list(results), added_schema.names).columns
            cast_results = [
                result.cast(dtype) for result, dtype in zip(results, arrow_types)
            ]
            yield pa.record_batch(
                [*chunk.select(passthrough_indices).columns, *cast_results],
                schema.names,
            )

    renamed = df.toDF(*(f"in{i}" for i in range(len(names))))
    return renamed.mapInArrow(append_columns, schema).toDF(
        *(field.name for field in fields)
    )


def compute_histogram(
    df: DataFrame, bin_fn: Callable[[pa.RecordBatch], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count how often ``bin_fn`` returns each index below ``num_bins`` over all chunks of ``df``.

    Each task counts into a local array and emits its non-zero bins in slices, which are summed in
    parallel. At most ``num_bins`` counters are collected to the driver, regardless of corpus size.
    """
    slice_width = -(-num_bins // _HISTOGRAM_SLICES)
    schema = "slice BIGINT, cells ARRAY<INT>, counts ARRAY<BIGINT>"

    def to_sparse_slices(counts: np.ndarray, first_slice: int) -> pa.RecordBatch:
        nonzero_bins = np.flatnonzero(counts)
        starts, lengths = find_runs(nonzero_bins // slice_width)
        return pa.record_batch(
            {
                "slice": first_slice + nonzero_bins[starts] // slice_width,
                "cells": to_list_array(
                    (nonzero_bins % slice_width).astype(np.int32), lengths
                ),
                "counts": to_list_array(counts[nonzero_bins], lengths),
            }
        )

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch, first_slice: int) -> None:
        slice_ids = (
            batch["slice"].take(batch["cells"].value_parent_indices()).to_numpy()
        )
        bins = (slice_ids - first_slice) * slice_width + batch[
            "cells"
        ].flatten().to_numpy()
        np.add.at(counts, bins, batch["counts"].flatten().to_numpy())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for chunk in split_batches(batches, "text"):
            np.add.at(counts, bin_fn(chunk), 1)
        yield to_sparse_slices(counts, 0)

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slice_width, np.int64)
        for batch in batches:
            accumulate(counts, batch, key[0].as_py())
        yield to_sparse_slices(counts, key[0].as_py())

    slice_totals = (
        df.mapInArrow(count_partition, schema)
        .groupBy("slice")
        .applyInArrow(sum_slice, schema)
    )
    totals = np.zeros(num_bins, np.int64)
    for batch in slice_totals.toArrow().to_batches():
        accumulate(totals, batch, 0)
    return totals
