"""Definitions of all tables the library reads or writes. Schemas are explicit, never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeSpec:
    """Order-independent rules for merging rows that different batches append for the same ``key``.

    ``values`` are SQL aggregates, each producing a column or a struct of columns. This lets a
    batch update a row by appending to the table, regardless of the table's size.
    """

    key: tuple[str, ...]
    values: tuple[str, ...]
    keep_if: str = "true"

    def __call__(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self.key).agg(
            *map(F.expr, (*self.values, f"{self.keep_if} AS kept"))
        )
        columns = (
            f"{name}.*" if dtype.startswith("struct") else name
            for name, dtype in merged_df.dtypes
        )
        return merged_df.filter("kept").select(*columns)


@dataclass(frozen=True)
class Table:
    """A table's name, schema, constraints and storage layout.

    ``required`` makes every column non-nullable, and each ``unique`` column must be free of
    duplicates. ``serial_key`` names a surrogate key that increments from 1. ``found_by`` is the
    lookup column used by batches; compacted files are sorted by it.
    """

    name: str
    schema: str
    required: bool = False
    unique: tuple[str, ...] = ()
    serial_key: str | None = None
    partition_by: str | None = None
    found_by: str | None = None
    fold: MergeSpec | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {c}" for c, dtype in self.types.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


# Composite key that identifies a record and defines the load order.
RECORD_KEY = ("src_file", "src_pos")

_FILE_FIELDS = "src_file STRING, arrived_at TIMESTAMP_NTZ, file_text STRING"
_POSITION_FIELDS = "src_file STRING, src_pos BIGINT"
_RAW_FIELDS = (
    "txn_date STRING, cust STRING, prod STRING, qty STRING, amount STRING, country STRING, "
    "rep_id STRING"
)
_REP_FIELDS = "first_name STRING, last_name STRING, territory STRING"
_CALENDAR_FIELDS = "year INT, quarter STRING, month INT"

# Raw feed: whole files, and records staged as text.
TXN_FILES = Table("txn_files", _FILE_FIELDS)
REP_FILES = Table("rep_files", _FILE_FIELDS)
TXN_RECORDS = Table(
    "txn_records", f"{_POSITION_FIELDS}, arrived_at TIMESTAMP_NTZ, {_RAW_FIELDS}"
)
TXN_CORRECTIONS = Table(
    "txn_corrections", f"correction_id BIGINT, {TXN_RECORDS.schema}"
)
LANDED_RECORDS = Table(
    "landed_records", f"{_POSITION_FIELDS}, arrival_day DATE, {_RAW_FIELDS}"
)

# Normalized tables.
PRODUCTS = Table(
    "products",
    "prod_id BIGINT, prod STRING",
    required=True,
    unique=("prod_id", "prod"),
    serial_key="prod_id",
)
CUSTOMERS = Table(
    "customers",
    "cust_id BIGINT, cust STRING, country STRING",
    required=True,
    unique=("cust_id", "cust"),
    serial_key="cust_id",
)
REPS = Table("reps", f"rep_id BIGINT, {_REP_FIELDS}", required=True, unique=("rep_id",))
SALES = Table(
    "salestxn",
    "txn_id BIGINT, prod_id BIGINT, cust_id BIGINT, rep_id BIGINT, txn_date DATE, qty BIGINT, "
    "amount BIGINT",
    required=True,
    unique=("txn_id",),
    serial_key="txn_id",
)

# Load audit tables.
LOAD_LOG = Table(
    "load_log",
    "src_file STRING, status STRING, record_count BIGINT, loaded_count BIGINT, "
    "first_txn_id BIGINT, last_txn_id BIGINT, total_sold BIGINT",
    found_by="src_file",
    fold=MergeSpec(
        key=("src_file",),
        values=(
            "max(status) AS status",
            "sum(record_count) AS record_count",
            "sum(loaded_count) AS loaded_count",
            "min(first_txn_id) AS first_txn_id",
            "max(last_txn_id) AS last_txn_id",
            "IF(count(total_sold) = count(*), try_sum(total_sold), NULL) AS total_sold",
        ),
    ),
)
SALE_SOURCES = Table(
    "sale_sources", f"txn_id BIGINT, {_POSITION_FIELDS}", found_by="src_file"
)
REJECTED_FILES = Table(
    "rejected_files",
    "src_file STRING, status STRING, fault STRING, child_count BIGINT, record_count BIGINT",
)
REJECTED_RECORDS = Table(
    "rejected_records",
    f"{_POSITION_FIELDS}, {_RAW_FIELDS}, reason STRING",
    found_by="src_file",
)
INVALID_RECORDS = Table("invalid_records", REJECTED_RECORDS.schema)
REJECTED_REPS = Table(
    "rejected_reps", f"{_POSITION_FIELDS}, rid STRING, {_REP_FIELDS}, reason STRING"
)
COUNTRYLESS_CUSTOMERS = Table(
    "countryless_customers", f"cust STRING, {_POSITION_FIELDS}"
)
UNKNOWN_REP_SALES = Table(
    "unknown_rep_sales", "txn_id BIGINT, rep_id BIGINT, amount BIGINT"
)
_TYPED_RECORD_FIELDS = (
    f"{_POSITION_FIELDS}, txn_date DATE, cust STRING, prod STRING, qty BIGINT, amount BIGINT, "
    "country STRING, rep_id BIGINT"
)
VALID_RECORDS = Table("valid_records", _TYPED_RECORD_FIELDS)
# A record is appended once when it becomes pending, and again when it is released.
WAITING_RECORDS = Table(
    "waiting_records",
    _TYPED_RECORD_FIELDS,
    found_by="cust",
    fold=MergeSpec(key=tuple(VALID_RECORDS.columns), values=(), keep_if="count(*) = 1"),
)

# Audit tables for strict loads and repairs.
REFUSED_FILES = Table(
    "refused_files", "src_file STRING, record_count BIGINT, reason STRING"
)
REFUSED_RECORDS = Table(
    "refused_records", f"{REJECTED_RECORDS.schema}, file_reason STRING"
)
RECOVERED_RECORDS = Table(
    "recovered_records",
    f"{TXN_RECORDS.schema}, original_file STRING, tag STRING, reason STRING",
)
SALVAGED_FILES = Table(
    "salvaged_files", "src_file STRING, fault STRING, recovered_count BIGINT"
)
UNLOADED_FILES = Table("unloaded_files", "src_file STRING, original_file STRING")
UNLOADED_SALES = Table(
    "unloaded_sales", f"{SALES.schema}, {_POSITION_FIELDS}", found_by="src_file"
)
MERGED_CUSTOMERS = Table(
    "merged_customers", "cust_id BIGINT, cust STRING, surviving_id BIGINT"
)

# Warehouse tables.
PRODUCT_FACTS = Table(
    "product_facts",
    f"prod_id BIGINT, prod_name STRING, {_CALENDAR_FIELDS}, region STRING, total_sold BIGINT",
    partition_by="year",
)
REP_FACTS = Table(
    "rep_facts",
    f"rep_id BIGINT, {_REP_FIELDS}, {_CALENDAR_FIELDS}, prod_name STRING, total_sold BIGINT",
    partition_by="year",
)
REP_FACT_CHANGES = Table(
    "rep_fact_changes",
    "rep_id BIGINT, year INT, month INT, prod_name STRING, total_sold BIGINT, outcome STRING",
)
UNMERGED_RECORDS = Table("unmerged_records", REJECTED_RECORDS.schema)
SALES_CUBE = Table(
    "sales_cube",
    "grain STRING, year INT, prod_name STRING, region STRING, territory STRING, "
    "sale_count BIGINT, total_sold BIGINT",
)
CUSTOMER_SKETCHES = Table(
    "customer_sketches",
    "prod_id BIGINT, year INT, month INT, sale_count BIGINT, sketch BINARY",
)

# Star schema.
SALES_FACTS = Table(
    "sales_facts",
    "month_id INT, prod_id BIGINT, rep_id BIGINT, region_id BIGINT, sale_count BIGINT, "
    "total_qty BIGINT, total_sold BIGINT",
)
MONTH_DIM = Table("month_dim", f"month_id INT, {_CALENDAR_FIELDS}")
PRODUCT_DIM = Table("product_dim", "prod_id BIGINT, prod_name STRING")
REGION_DIM = Table("region_dim", "region_id BIGINT, region STRING")
REP_DIM = Table("rep_dim", f"rep_id BIGINT, {_REP_FIELDS}")

# Report tables.
REPORT_TOP_REPS = Table(
    "report_top_reps",
    f"line_no INT, year INT, rep_id BIGINT, {_REP_FIELDS}, total_sold BIGINT",
)
REPORT_MONTHLY = Table(
    "report_monthly",
    "line_no INT, year INT, month INT, month_start DATE, label STRING, total_sold BIGINT",
)

# Tables maintained by streaming jobs.
REP_MONTH_TOTALS = Table(
    "rep_month_totals",
    "year INT, month INT, rep_id BIGINT, total_sold BIGINT",
    partition_by="year",
)
LEADERBOARD = Table(
    "leaderboard",
    "year INT, month INT, rank INT, rep_id BIGINT, first_name STRING, last_name STRING, "
    "total_sold BIGINT",
    partition_by="year",
)
NEW_CUSTOMERS = Table(
    "new_customers",
    "cust STRING, first_at TIMESTAMP_NTZ, first_file STRING, first_pos BIGINT, "
    "country_at TIMESTAMP_NTZ, country_file STRING, country_pos BIGINT, country STRING, "
    "record_count BIGINT",
    found_by="cust",
    fold=MergeSpec(
        key=("cust",),
        values=(
            "min(struct(first_at, first_file, first_pos)) AS seen",
            "min(struct(country_at, country_file, country_pos, country))"
            " FILTER (WHERE country IS NOT NULL) AS stated",
            "sum(record_count) AS record_count",
        ),
    ),
)
_FEED_COUNT_FIELDS = "record_count BIGINT, invalid_count BIGINT, unknown_rep_count BIGINT, late_count BIGINT"
FEED_FILES = Table(
    "feed_files", "arrival_day DATE, src_file STRING", found_by="src_file"
)
FEED_HEALTH = Table(
    "feed_health", f"arrival_day DATE, file_count BIGINT, {_FEED_COUNT_FIELDS}"
)
