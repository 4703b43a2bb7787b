"""Build the rep table from raw roster entries, preserving the keys assigned by the roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_roster_key
from tallyhouse.operators.lookup import lookup

_REP_DETAILS = "struct(first_name, last_name, territory)"
_IS_COMPLETE = (
    "coalesce(first_name <> '' AND last_name <> '' AND territory <> '', false)"
)


def with_rep_keys(entries: DataFrame) -> DataFrame:
    return entries.withColumn("rep_id", parse_roster_key("rid"))


def validate_roster(entries: DataFrame) -> DataFrame:
    """Add ``rep_id`` and a rejection ``reason``, which is null for a key's first complete entry."""
    keyed_entries = with_rep_keys(entries)
    first_positions = (
        keyed_entries.filter(_IS_COMPLETE)
        .groupBy("rep_id")
        .agg(F.min("src_pos").alias("first_pos"))
    )
    return lookup(keyed_entries, first_positions, "rep_id").selectExpr(
        "* EXCEPT (first_pos)",
        f"""CASE WHEN rep_id IS NULL THEN 'bad key'
                 WHEN NOT {_IS_COMPLETE} THEN 'incomplete'
                 WHEN src_pos > first_pos THEN 'repeated key' END AS reason""",
    )


def merge_roster(stored_reps: DataFrame, roster: DataFrame) -> DataFrame:
    """Upsert a roster into the stored reps, recording each rep's change type as ``outcome``.

    Reps missing from the roster are retained so that their historical sales still join to a rep.
    """
    old = stored_reps.selectExpr("rep_id", f"{_REP_DETAILS} AS old")
    new = roster.selectExpr("rep_id", f"{_REP_DETAILS} AS new")
    return (
        old.join(new, "rep_id", "full")
        .selectExpr(
            "rep_id",
            "coalesce(new, old) AS details",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'retained'
                    WHEN old = new THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
        )
        .select("rep_id", "details.*", "outcome")
    )
