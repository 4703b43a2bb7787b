"""Parse and validate sales records whose fields are raw strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_key, parse_measure, parse_us_date
from tallyhouse.schemas import RECORD_KEY

COUNTRY_IS_MISSING = "coalesce(country, '') = ''"
UNRESOLVED_ENTITY = "unresolved entity in "

_NAME_COLUMNS = ("cust", "prod")
_PARSERS = {
    "txn_date": parse_us_date,
    "qty": parse_measure,
    "amount": parse_measure,
    "rep_id": parse_key,
}
# A country is required per customer, not per record.
_REQUIRED_COLUMNS = (*_NAME_COLUMNS, *_PARSERS)
_IS_VALID = " AND ".join(
    [f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS]
    + [f"{name} <> ''" for name in _NAME_COLUMNS]
)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records that were staged more than once, keeping the earliest arrival time."""
    if "arrived_at" not in records.columns:
        return records.distinct()
    dedup_columns = [column for column in records.columns if column != "arrived_at"]
    return records.groupBy(*dedup_columns).agg(F.min("arrived_at").alias("arrived_at"))


def parse_fields(records: DataFrame) -> DataFrame:
    """Parse the date, measures and rep key into typed columns."""
    return records.withColumns({name: parse(name) for name, parse in _PARSERS.items()})


def judge_records(records: DataFrame, at_risk: str = "false") -> DataFrame:
    """Parse the fields and add ``reason``, which lists validation errors and is null if valid.

    ``received`` holds the raw values of the parsed fields for quarantine. To save space, it is set
    only for invalid records and those matching ``at_risk``, a SQL condition for records that may
    be rejected later. A field listed in ``unresolved`` has incomplete text, which is also an error.
    """
    is_valid_sql = _IS_VALID
    error_exprs = [
        _field_error_sql(name, suffix=f" {name}") for name in _REQUIRED_COLUMNS
    ]
    if "unresolved" in records.columns:
        is_valid_sql += " AND unresolved IS NULL"
        error_exprs.append(f"concat('{UNRESOLVED_ENTITY}', unresolved)")
    with_raw_fields = records.selectExpr(
        "*", f"struct({', '.join(_PARSERS)}) AS received"
    )
    return parse_fields(with_raw_fields).selectExpr(
        "* EXCEPT (received)",
        f"IF({is_valid_sql} AND NOT ({at_risk}), NULL, received) AS received",
        f"IF({is_valid_sql}, NULL, concat_ws(', ', {', '.join(error_exprs)})) AS reason",
    )


def get_accepted_records(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return records with a ``reason`` in their raw form, so they can be fixed and resubmitted."""
    rejected = restore_raw_fields(validated.filter("reason IS NOT NULL"))
    return rejected.select(*RECORD_KEY, *_REQUIRED_COLUMNS, "country", "reason")


def restore_raw_fields(validated: DataFrame) -> DataFrame:
    return validated.selectExpr(
        f"* EXCEPT ({', '.join(_PARSERS)}, received)", "received.*"
    )


def get_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the key and typed ``columns`` of the valid records, deduplicated.

    Other input columns are not shuffled. The validity filter runs after deduplication because
    filtering first would parse every field twice.
    """
    agg_exprs = [F.expr(f"min({column}) AS {column}") for column in columns]
    return (
        parse_fields(records)
        .groupBy(*RECORD_KEY)
        .agg(F.expr(f"every({_IS_VALID}) AS is_valid"), *agg_exprs)
        .filter("is_valid")
        .drop("is_valid")
    )


def find_field_errors(records: DataFrame) -> DataFrame:
    """Return one row per 'missing' or 'unreadable' required field, with its raw text."""
    stack_args = ", ".join(
        f"'{name}', {_raw_field_sql(name)}, {_field_error_sql(name)}"
        for name in _REQUIRED_COLUMNS
    )
    return (
        judge_records(records, at_risk="true")
        .selectExpr(
            *RECORD_KEY,
            f"stack({len(_REQUIRED_COLUMNS)}, {stack_args}) AS (field, raw_text, reason)",
        )
        .filter("reason IS NOT NULL")
    )


def _raw_field_sql(name: str) -> str:
    return f"received.{name}" if name in _PARSERS else name


def _field_error_sql(name: str, suffix: str = "") -> str:
    return f"""CASE WHEN coalesce({_raw_field_sql(name)}, '') = '' THEN 'missing{suffix}'
                    WHEN {name} IS NULL THEN 'unreadable{suffix}' END"""
