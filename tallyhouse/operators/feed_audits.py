"""Data quality checks that run on the incoming feed before it is loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.records import (
    deduplicate_records,
    judge_records,
    get_valid_records,
)
from tallyhouse.schemas import RECORD_KEY
from tallyhouse.sources.drop_folder import (
    SALES_FILE_PATTERN,
    filter_sales_files,
    compute_text_digests,
    with_size,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.xml_records import SALE_LAYOUT, RecordLayout, scan_records


def build_load_manifest(
    files: DataFrame, pattern: str = SALES_FILE_PATTERN
) -> DataFrame:
    """List the sales files with their size and load order."""
    sales_files = with_size(filter_sales_files(files, pattern)).select(
        "src_file", "size_bytes"
    )
    numbered = number_rows(sales_files, ["src_file"], "load_order")
    return numbered.select("src_file", "load_order", "size_bytes")


def record_counts(files: DataFrame, record_tag: str = SALE_LAYOUT.tag) -> DataFrame:
    """Return each file's status and counts without extracting any fields."""
    return scan_records(files, RecordLayout(record_tag)).files.drop("fault")


def find_resent_files(
    files: DataFrame,
    layout: RecordLayout = SALE_LAYOUT,
    records: DataFrame | None = None,
    compare_texts: bool = True,
) -> DataFrame:
    """Find files with the same records, in the same order, as a file that arrived earlier.

    A file's fingerprint is the XOR of the SHA-256 digests of each record and its position. XOR is
    order-independent, so a file's records never need to be collected in one partition.

    The files are parsed unless their raw string ``records`` are provided. If ``compare_texts`` is
    false, ``same_text`` is null, which saves a pass over the file contents.
    """
    records = records or scan_records(files, layout).records
    fields_sql = ", ".join(
        f"coalesce({name}, '')" for name in [*layout.attributes, *layout.children]
    )
    digest_sql = f"sha2(to_json(array(string(src_pos), {fields_sql})), 256) AS digest"
    xor_exprs = [
        f"bit_xor(bigint(conv(substr(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31)
    ]
    content_hashes = (
        records.selectExpr("src_file", digest_sql)
        .groupBy("src_file")
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr(f"array({', '.join(xor_exprs)}) AS content"),
        )
    )
    text_digests = compute_text_digests(files)
    if not compare_texts:
        text_digests = text_digests.withColumn(
            "text_digest", F.lit(None).cast("string")
        )
    fingerprints = stage(
        content_hashes.join(text_digests, "src_file"), "file-fingerprints"
    )

    originals = (
        fingerprints.groupBy("content", "record_count")
        .agg(
            F.expr("min(struct(arrived_at, src_file, text_digest)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup(fingerprints, originals, ["content", "record_count"], "inner")
        .filter("src_file <> original.src_file")
        .selectExpr(
            "src_file",
            "original.src_file AS original_file",
            "record_count",
            "text_digest = original.text_digest AS same_text",
        )
    )


def validate_files(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Accept or reject each staged file as a whole, independently of the other files.

    A file is rejected if it has an invalid record or provides no country for a new customer.
    """
    validated = judge_records(records).selectExpr(
        *RECORD_KEY,
        "cust",
        "reason IS NOT NULL AS invalid",
        "country <> '' AS has_country",
    )
    file_customer_stats = (
        deduplicate_records(validated)
        .groupBy("src_file", "cust")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(invalid) AS invalid_records"),
            F.expr("min(src_pos) FILTER (WHERE invalid) AS invalid_pos"),
            F.expr("count_if(has_country) = 0 AS lacks_country"),
        )
    )
    stored_customers = customers.selectExpr("cust", "true AS is_stored").distinct()
    missing_country_sql = "cust <> '' AND lacks_country AND is_stored IS NULL"
    return (
        lookup(file_customer_stats, stored_customers, "cust", keys_like=records)
        .groupBy("src_file")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("sum(invalid_records) AS invalid_count"),
            F.expr("min(invalid_pos) AS first_invalid_pos"),
            F.expr(f"count_if({missing_country_sql}) AS countryless_count"),
        )
        .selectExpr("*", "invalid_count = 0 AND countryless_count = 0 AS accepted")
    )


def find_country_conflicts(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Find countries in ``records`` that differ from the customer's stored or first stated one."""
    with_country = records.filter("cust <> '' AND country <> ''").select(
        *RECORD_KEY, "cust", "country"
    )
    stated_countries = (
        deduplicate_records(with_country)
        .groupBy("cust", F.col("country").alias("stated_country"))
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("min(struct(src_file, src_pos)) AS since"),
        )
    )
    first_stated = F.first("stated_country").over(
        Window.partitionBy("cust").orderBy("since")
    )
    stored_countries = customers.groupBy("cust").agg(
        F.expr("min_by(country, cust_id) AS stored_country")
    )
    return (
        stated_countries.withColumn("first_stated", first_stated)
        .join(stored_countries, "cust", "left")
        .selectExpr(
            "cust",
            "stated_country",
            "coalesce(stored_country, first_stated) AS kept_country",
            "stored_country IS NOT NULL AS is_stored",
            "record_count",
            "since.src_file AS first_file",
        )
        .filter("stated_country <> kept_country")
    )


def late_sales_by_month(records: DataFrame) -> DataFrame:
    """Aggregate sales by sale month and arrival month, with a running total per sale month."""
    sales = get_valid_records(records, "txn_date", "amount", "arrived_at").selectExpr(
        "trunc(txn_date, 'MONTH') AS sale_month",
        "trunc(CAST(arrived_at AS DATE), 'MONTH') AS arrival_month",
        "amount",
    )
    running_window = Window.partitionBy("sale_month").orderBy("arrival_month")
    return (
        sales.groupBy("sale_month", "arrival_month")
        .agg(F.expr("count(*) AS record_count"), F.expr("sum(amount) AS total_sold"))
        .select(
            "sale_month",
            "arrival_month",
            (month_index("arrival_month") - month_index("sale_month")).alias(
                "months_late"
            ),
            "record_count",
            "total_sold",
            F.sum("total_sold").over(running_window).alias("known_total"),
        )
    )
