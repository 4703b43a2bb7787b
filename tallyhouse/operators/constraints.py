"""Queries that find key constraint violations, since Parquet does not enforce constraints.

Generated keys are nearly consecutive within a file, so checks on them first pack every range of
64 keys into one bitmap. That makes their shuffle up to 64 times smaller than the table.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import fits_broadcast, lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.schemas import Table
from tallyhouse.sources.scratch import stage


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


def find_duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their ``occurrences``."""
    return (
        df.groupBy(*key)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def build_key_bitmaps(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Build a ``bitmap`` of the ``key`` values present in each ``key_range`` of 64 integers."""
    return df.groupBy(*group_cols, F.expr(f"shiftright({key}, 6) AS key_range")).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"bit_or(shiftleft(1L, CAST(({key}) & 63 AS INT))) AS bitmap"),
    )


def find_ranges_with_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the ranges of 64 integer keys that contain more rows than distinct keys."""
    return (
        build_key_bitmaps(df, key)
        .filter("row_count > bit_count(bitmap)")
        .select("key_range")
    )


def find_duplicate_serial_keys(df: DataFrame, key: str) -> DataFrame:
    """Like ``find_duplicate_keys``, but prefilter to ranges with duplicates when broadcastable."""
    duplicate_ranges = stage(find_ranges_with_duplicates(df, key), "crowded-ranges")
    keys = df.selectExpr(key, f"shiftright({key}, 6) AS key_range")
    if fits_broadcast(duplicate_ranges):
        keys = keys.join(F.broadcast(duplicate_ranges), "key_range", "left_semi")
    return find_duplicate_keys(keys, key)


def require_unique(table: Table, added: DataFrame, existing: DataFrame | None) -> None:
    """Raise if ``added`` duplicates a unique key, either internally or against ``existing``.

    New serial keys are assumed to exceed existing ones, so are only checked against each other.
    """
    violations = []
    for key in table.unique:
        new_keys = added.selectExpr(key)
        if key == table.serial_key:
            duplicates = find_ranges_with_duplicates(new_keys, key)
        else:
            conflicting_keys = existing.selectExpr(key).join(new_keys, key, "left_semi")
            duplicates = find_duplicate_keys(new_keys.union(conflicting_keys), key)
        violations.append(duplicates.selectExpr(f"'{key}' AS key"))
    if violation := reduce(DataFrame.union, violations).orderBy("key").first():
        raise ConstraintViolation(
            f"{table.name}.{violation.key} would hold repeated values"
        )


def find_key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return the maximal ranges of unused integers between 1 and the largest ``key``.

    An edge is a number n where exactly one of n and n + 1 is in use, treating 0 as used. Sorted
    edges form pairs that each bound a gap; the final, unpaired edge is the largest key.
    """
    bit_transitions = """
        IF(bitmap = -1, array(0, 64),
           filter(sequence(0, 64), bit -> IF(bit = 0, 0, getbit(bitmap, bit - 1))
                                       <> IF(bit = 64, 0, getbit(bitmap, bit))))
    """
    candidate_edges = (
        build_key_bitmaps(df.filter(f"{key} >= 1"), f"{key} - 1")
        .selectExpr("key_range", f"explode({bit_transitions}) AS bit")
        .selectExpr("key_range * 64 + bit AS edge")
        .union(df.sparkSession.sql("SELECT 0L"))
    )
    # When consecutive keys span a range boundary, both ranges emit it and it is not a real edge.
    edges = candidate_edges.groupBy("edge").count().filter("count = 1")
    return (
        number_rows(edges, ["edge"], "place")
        .groupBy(F.expr("(place + 1) DIV 2"))
        .agg(F.expr("min(edge) AS low"), F.expr("max(edge) AS high"))
        .filter("low < high")
        .selectExpr(
            "low + 1 AS gap_start", "high AS gap_end", "high - low AS missing_count"
        )
    )


def flag_unknown_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``unknown_<key>`` for each foreign key: true if it has no match in its parent table."""
    flagged = df
    for key, parent in parents.items():
        lookup_keys = parent.select(key)
        unknown_condition = "listed IS NULL"
        if not fits_broadcast(lookup_keys):
            # The missing keys are usually few enough to broadcast when the parent keys are not.
            lookup_keys, unknown_condition = _missing_keys(df, lookup_keys, key)
        flagged = lookup(
            flagged, lookup_keys.selectExpr(key, "true AS listed"), key, keys_like=df
        )
        flagged = flagged.selectExpr(
            "* EXCEPT (listed)", f"{unknown_condition} AS unknown_{key}"
        )
    return flagged


def _missing_keys(
    df: DataFrame, parent_keys: DataFrame, key: str
) -> tuple[DataFrame, str]:
    """Return keys absent from ``parent_keys`` and a SQL predicate that detects an unknown key.

    The predicate expects the returned keys to be joined in and flagged as ``listed``. Generated
    keys leave few values in their range unused, and those can be found without reading ``df``.
    Otherwise, fall back to scanning ``df`` for the missing keys it references.
    """
    min_key, max_key, key_count = parent_keys.agg(
        F.min(key), F.max(key), F.count(key)
    ).first()
    if isinstance(min_key, int) and max_key - min_key < 2 * key_count:
        key_range = parent_keys.sparkSession.range(min_key, max_key).toDF(key)
        unused = stage(key_range.join(parent_keys, key, "left_anti"), "unused-keys")
        if fits_broadcast(unused):
            return (
                unused,
                f"coalesce(listed, {key} NOT BETWEEN {min_key} AND {max_key}, false)",
            )
    missing = df.select(key).distinct().join(parent_keys, key, "left_anti")
    return stage(missing, "missing-keys"), "listed IS NOT NULL"


def find_orphan_sales(sales: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per sale and foreign key that has no matching parent row."""
    flagged = flag_unknown_keys(sales.selectExpr("txn_id", "amount", *parents), parents)
    stack_args = ", ".join(f"'{key}', {key}, unknown_{key}" for key in parents)
    return (
        flagged.filter(" OR ".join(f"unknown_{key}" for key in parents))
        .selectExpr(
            "txn_id",
            f"stack({len(parents)}, {stack_args}) AS (field, missing_key, broken)",
            "amount",
        )
        .filter("broken")
        .drop("broken")
    )
