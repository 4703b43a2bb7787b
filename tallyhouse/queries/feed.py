"""Queries that read and search the XML feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import feed_audits, xml_search
from tallyhouse.operators.records import deduplicate_records, parse_fields
from tallyhouse.plans.members import scan_roster
from tallyhouse.queries.shared_sql import TYPED_RECORDS
from tallyhouse.queries.workspace import open_store
from tallyhouse.schemas import (
    RECORD_KEY,
    REJECTED_FILES,
    REP_FILES,
    TXN_FILES,
    TXN_RECORDS,
)
from tallyhouse.sources.drop_folder import SALES_FILE_PATTERN, filter_sales_files
from tallyhouse.sources.tables import TableFolder
from tallyhouse.sources.xml_records import REP_LAYOUT, SALE_LAYOUT, scan_records


def _read_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_sales_files(TableFolder(spark, data_dir).read(TXN_FILES))


def discover_files(
    spark: SparkSession, data_dir: str, pattern: str = SALES_FILE_PATTERN
) -> DataFrame:
    """List the sales files in load order, regardless of their contents."""
    return feed_audits.build_load_manifest(
        TableFolder(spark, data_dir).read(TXN_FILES), pattern
    )


DISCOVER_FILES_SQL = f"""
SELECT src_file, row_number() OVER (ORDER BY src_file) AS load_order,
    strlen(file_text) AS size_bytes
FROM txn_files
WHERE regexp_matches(src_file, '{SALES_FILE_PATTERN}') AND NOT contains(src_file, '/')
"""


def scan_reps_xml(
    spark: SparkSession, data_dir: str, tag: str = REP_LAYOUT.tag
) -> DataFrame:
    """Read the raw roster entries, including duplicate and incomplete ones."""
    files = TableFolder(spark, data_dir).read(REP_FILES)
    return scan_roster(files, layout=replace(REP_LAYOUT, tag=tag)).records.drop(
        "src_file"
    )


def scan_txn_xml(
    spark: SparkSession,
    data_dir: str,
    tag: str = SALE_LAYOUT.tag,
    output: str | None = None,
) -> DataFrame:
    """Read all sales records as raw text, and list the faulty files in ``rejected_files``."""
    scan = scan_records(
        _read_sales_files(spark, data_dir), replace(SALE_LAYOUT, tag=tag)
    )
    open_store(spark, output).replace(REJECTED_FILES, scan.faulty_files)
    return scan.records


def xml_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every product and customer name from the sales files, at any nesting depth."""
    return xml_search.extract_descendant_texts(
        _read_sales_files(spark, data_dir), ["prod", "cust"]
    )


def xml_sibling_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the sibling country element that follows each customer name, per file."""
    return xml_search.lookup_sibling_values(
        _read_sales_files(spark, data_dir), "cust", "country"
    )


def xml_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per sales file, and flag files that are malformed or use unexpected tags."""
    return feed_audits.record_counts(_read_sales_files(spark, data_dir))


def xml_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML paths in the sales files to detect unmapped, duplicate or renamed fields."""
    return xml_search.profile_structure(_read_sales_files(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's sales under another name, even if reformatted."""
    return feed_audits.find_resent_files(_read_sales_files(spark, data_dir))


def parse_txn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, measures and rep key of each staged record; invalid values become null."""
    columns = [*RECORD_KEY, "txn_date", "qty", "amount", "rep_id"]
    records = TableFolder(spark, data_dir).read(TXN_RECORDS)
    return deduplicate_records(parse_fields(records).selectExpr(*columns))


PARSE_TXN_FIELDS_SQL = f"""
WITH {TYPED_RECORDS}
SELECT src_file, src_pos, txn_date, qty, amount, rep_id FROM typed
"""
