"""Find new products and customers in sales records, and look up dimension keys and attributes.

Names are matched exactly. "First" always means ordered by file name (bytewise), then by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import fits_broadcast, lookup
from tallyhouse.operators.records import COUNTRY_IS_MISSING
from tallyhouse.sources.scratch import stage


def find_new_products(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return names not in ``products``, with their first record's ``src_file`` and ``src_pos``."""
    return (
        records.filter("prod <> ''")
        .groupBy("prod")
        .agg(F.expr("min(struct(src_file, src_pos)) AS entry"))
        .join(products, "prod", "left_anti")
        .select("prod", "entry.*")
    )


def find_new_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return names not in ``customers``, each with the ``country`` to store for it.

    A customer is created from the first file that provides its country. ``src_file`` and
    ``src_pos`` identify its first record in that file, and ``first_file`` is the first file that
    contains the name. If no file provides a country, ``country`` is null and the source columns
    identify the customer's first record overall.
    """
    named_records = records.filter("cust <> ''")
    first_record_sql = "min(struct(src_file, src_pos, country))"
    new_customers = (
        named_records.groupBy("cust")
        .agg(
            F.expr(
                f"{first_record_sql} FILTER (WHERE country <> '' AND src_pos IS NOT NULL) AS entry"
            ),
            F.expr("min(src_file) AS first_file"),
        )
        .join(customers, "cust", "left_anti")
        .withColumn("src_file", F.coalesce("entry.src_file", "first_file"))
    )
    # Only records without a country can appear earlier in the file, and those are rare.
    earlier_positions = named_records.filter(COUNTRY_IS_MISSING).groupBy(
        "cust", "src_file"
    )
    earlier_positions = earlier_positions.agg(F.expr("min(src_pos) AS earlier_pos"))
    return new_customers.join(
        earlier_positions, ["cust", "src_file"], "left"
    ).selectExpr(
        "cust",
        "entry.country",
        "src_file",
        "least(entry.src_pos, earlier_pos) AS src_pos",
        "first_file",
    )


def flag_missing_country(
    validated: DataFrame, new_customers: DataFrame, any_file: bool = False
) -> DataFrame:
    """Set ``reason`` on valid records whose customer has no country yet, keeping existing reasons.

    ``new_customers`` is the result of ``find_new_customers`` on the valid records. A country
    applies from the file that provides it onward, or to earlier files too if ``any_file`` is set.
    """
    late_country_sql = "false" if any_file else "first_file < src_file"
    pending_customers = new_customers.filter(
        f"country IS NULL OR {late_country_sql}"
    ).selectExpr("cust", "country IS NULL AS never_enters", "src_file AS entry_file")

    def flag_records(
        records: DataFrame, customers: DataFrame, at_risk: str = "true"
    ) -> DataFrame:
        reject_condition = f"{at_risk} AND (never_enters OR src_file < entry_file)"
        return lookup(records, customers, "cust").selectExpr(
            "* EXCEPT (reason, never_enters, entry_file)",
            f"coalesce(reason, IF({reject_condition}, 'customer without country', NULL)) AS reason",
        )

    if fits_broadcast(pending_customers):
        return flag_records(validated, pending_customers)
    # Until this subset is staged, the planner estimates it to be as large as all new customers.
    staged = stage(pending_customers, "countryless-customers")
    if fits_broadcast(staged):
        return flag_records(validated, staged, at_risk=COUNTRY_IS_MISSING)
    # Records with a country always pass this check, so only the few without one are shuffled.
    flagged = flag_records(validated.filter(COUNTRY_IS_MISSING), staged)
    return validated.filter(f"NOT {COUNTRY_IS_MISSING}").unionByName(flagged)


def with_dimension_keys(
    records: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Look up each record's ``prod_id`` and ``cust_id`` by name; unmatched names get null.

    If a dimension has duplicate names, the lowest key is used so the join cannot duplicate sales.
    """
    product_keys = products.groupBy("prod").agg(F.min("prod_id").alias("prod_id"))
    customer_keys = customers.groupBy("cust").agg(F.min("cust_id").alias("cust_id"))
    with_product = lookup(records, product_keys, "prod", keys_like=keys_like)
    return lookup(with_product, customer_keys, "cust", keys_like=keys_like or records)


def with_dimension_attributes(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add ``prod``, ``cust`` and the customer's ``country`` to each stored sale."""
    enriched = lookup(
        lookup(sales, customers, "cust_id"), products, "prod_id", keys_like=sales
    )
    return enriched.selectExpr(*sales.columns, "prod", "cust", "country")


def product_names(products: DataFrame) -> DataFrame:
    return products.selectExpr("prod_id", "prod AS prod_name")


def customer_regions(customers: DataFrame) -> DataFrame:
    """Select each customer's country as ``region``, the name used in facts and reports."""
    return customers.selectExpr("cust_id", "country AS region")


def with_region(
    sales: DataFrame, customers: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Select ``txn_id``, ``cust_id`` and ``columns``, and add ``region`` (null if unknown)."""
    # txn_id is read only for salted joins, where it spreads otherwise identical sales across salts.
    projected = sales.selectExpr("txn_id", "cust_id", *columns)
    return lookup(projected, customer_regions(customers), "cust_id", tasks=tasks)
