"""Helpers to build inputs and compare results."""

from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas

INPUT_TABLES = (
    schemas.TXN_FILES,
    schemas.REP_FILES,
    schemas.TXN_RECORDS,
    schemas.TXN_CORRECTIONS,
    schemas.PRODUCTS,
    schemas.CUSTOMERS,
    schemas.REPS,
    schemas.SALES,
)
ARRIVAL_TIME = datetime(2023, 3, 1, 12)

# Force large-data code paths on small inputs: salted joins, multiple blocks, document splitting.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.tallyhouse.xml.pieceBytes": "300",
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def _make_arrow_table(table, records):
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row)) for row in records], schema
    )


def make_df(spark, table, records):
    """Create a DataFrame from tuples; ``table`` is a table definition or a DDL schema string."""
    table = schemas.Table("rows", table) if isinstance(table, str) else table
    return spark.createDataFrame(_make_arrow_table(table, records), table.schema)


def write_parquet(path, table, records):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table, records), path)


def write_tables(output_dir, records_by_table):
    for table, records in records_by_table.items():
        write_parquet(output_dir / f"{table.name}.parquet", table, records)
    return str(output_dir)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def read_stored_rows(data_dir, table):
    return _to_tuples(pq.read_table(f"{data_dir}/{table.name}.parquet"))


def sort_rows(records):
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def rows(result, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    return sort_rows(
        _to_tuples(_to_arrow(result.select(list(columns)) if columns else result))
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(query))


def fetch_sql_rows(data_dir, query):
    return sort_rows(_to_tuples(run_sql(data_dir, query)))


def assert_equals_sql(result, data_dir, query):
    actual = _to_arrow(result)
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sort_rows(_to_tuples(actual)), sort_rows(_to_tuples(expected))
    ):
        assert actual_row == expected_row or actual_row == tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )


def make_record(src_file, src_pos, arrived_at=ARRIVAL_TIME, **overrides):
    """Build a staged record from valid defaults and the given field overrides."""
    defaults = {
        "txn_date": "1/5/2020",
        "cust": "Acme",
        "prod": "Zorvex",
        "qty": "1",
        "amount": "10",
        "country": "Arvenia",
        "rep_id": "100",
    }
    return (src_file, src_pos, arrived_at, *(defaults | overrides).values())


def make_sale_xml(tag="salestxn", **overrides):
    """Build an XML sales record from valid defaults and overrides; None omits a field."""
    tags = ("date", "cust", "prod", "qty", "amount", "country", "repID")
    fields = [
        pair
        for pair in zip(tags, make_record("", 0, **overrides)[3:])
        if pair[1] is not None
    ]
    children = "".join(f"<{name}>{escape(text)}</{name}>" for name, text in fields)
    return f"<{tag}>{children}</{tag}>"


def rep_xml(rid, first="Ada", last="North", territory="East"):
    children = f"<firstName>{first}</firstName><lastName>{last}</lastName>"
    return f'<rep rID="{rid}">{children}<territory>{territory}</territory></rep>'


def make_xml_document(*children, root="txns"):
    return f"<{root}>\n  " + "\n  ".join(children) + f"\n</{root}>"


def make_files_df(spark, texts):
    return make_df(
        spark,
        schemas.TXN_FILES,
        [(name, ARRIVAL_TIME, text) for name, text in texts.items()],
    )


def write_files(output_dir, contents):
    for name, content in contents.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(output_dir)
