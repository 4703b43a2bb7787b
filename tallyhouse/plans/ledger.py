"""Track which staged records each table has ingested, so that none is counted twice.

Duplicates may arrive months late, so entries never expire. The ledger stays small by storing one
bit per record: each row is a bitmap of 64 consecutive positions in a file. It is written in the
same batch as its target table, keeping the two consistent. A batch reads only the entries for its
own files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import build_key_bitmaps
from tallyhouse.operators.lookup import lookup, prune_by_keys
from tallyhouse.operators.records import deduplicate_records
from tallyhouse.schemas import Table
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Batch

_RANGE_KEY = ["src_file", "key_range"]


def get_ledger_table(table: Table) -> Table:
    schema = "src_file STRING, key_range BIGINT, bitmap BIGINT"
    return Table(f"{table.name}_ledger", schema, found_by="src_file")


def register_records(batch: Batch, table: Table, records: DataFrame) -> DataFrame:
    """Mark ``records`` as ingested into ``table`` and return the new ledger entries."""
    entries = build_key_bitmaps(records, "src_pos", "src_file").sortWithinPartitions(
        "src_file"
    )
    return batch.append(get_ledger_table(table), entries)


def register_and_deduplicate(
    batch: Batch, table: Table, records: DataFrame
) -> DataFrame:
    """Register ``records`` in the ledger of ``table`` and return the unseen ones, deduplicated."""
    history = (
        batch.read(get_ledger_table(table))
        if batch.store.has(get_ledger_table(table))
        else None
    )
    entries = register_records(batch, table, records)
    if history is None:
        return deduplicate_records(records)

    # Prune the history to the key ranges in this batch; there are usually only a few.
    history = prune_by_keys(history, entries, "src_file")
    overlapping = lookup(history, entries.select(*_RANGE_KEY), _RANGE_KEY, "left_semi")
    seen_bitmaps = stage(
        overlapping.groupBy(*_RANGE_KEY).agg(F.expr("bit_or(bitmap) AS bitmap")),
        "seen-records",
    )
    records_with_range = deduplicate_records(records).selectExpr(
        "*", "shiftright(src_pos, 6) AS key_range"
    )
    return (
        records_with_range.join(seen_bitmaps, _RANGE_KEY, "left")
        .filter("bitmap IS NULL OR getbit(bitmap, int(src_pos & 63)) = 0")
        .drop("key_range", "bitmap")
    )
