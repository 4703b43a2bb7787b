"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

_WHITESPACE_PATTERN = r"[ \t-\r]*"
_DECIMAL_PATTERN = rf"'{_WHITESPACE_PATTERN}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}'"

# records: deduplicated staged records; typed: with parsed fields; valid: those passing validation.
TYPED_RECORDS = f"""
records AS (SELECT DISTINCT * FROM txn_records),
typed AS (
    SELECT src_file, src_pos, arrived_at, cust, prod, country,
        CASE WHEN regexp_full_match(txn_date, ' *[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}{_WHITESPACE_PATTERN}')
            THEN try_strptime(regexp_extract(txn_date, '[0-9/]+'),
                '%m/%d/%Y')::DATE END AS txn_date,
        CASE WHEN regexp_full_match(qty, {_DECIMAL_PATTERN})
            THEN try_cast(trunc(try_cast(qty AS DECIMAL(38, 18))) AS BIGINT) END AS qty,
        CASE WHEN regexp_full_match(amount, {_DECIMAL_PATTERN})
            THEN try_cast(trunc(try_cast(amount AS DECIMAL(38, 18))) AS BIGINT) END AS amount,
        CASE WHEN regexp_full_match(rep_id, '{_WHITESPACE_PATTERN}[0-9]+{_WHITESPACE_PATTERN}')
            THEN try_cast(rep_id AS BIGINT) END AS rep_id
    FROM records
),
valid AS (
    SELECT * FROM typed
    WHERE cust <> '' AND prod <> '' AND txn_date IS NOT NULL
        AND qty IS NOT NULL AND amount IS NOT NULL AND rep_id IS NOT NULL
)"""

# sales: all stored sales, enriched with calendar columns and product, customer and rep attributes.
DETAILED_SALES = """
sales AS (
    SELECT s.*, year(txn_date)::INT AS year, 'Q' || quarter(txn_date) AS quarter,
        month(txn_date)::INT AS month, prod AS prod_name, country AS region,
        first_name, last_name, territory
    FROM salestxn s
    LEFT JOIN products USING (prod_id)
    LEFT JOIN customers USING (cust_id)
    LEFT JOIN reps USING (rep_id)
)"""

# Both fact tables, including the key columns that are dropped on write.
MONTHLY_FACTS = f"""
{DETAILED_SALES},
product_facts AS (
    SELECT prod_id, prod_name, year, quarter, month, region, sum(amount)::BIGINT AS total_sold,
        cust_id
    FROM sales GROUP BY ALL
),
rep_facts AS (
    SELECT rep_id, first_name, last_name, territory, year, quarter, month, prod_name,
        sum(amount)::BIGINT AS total_sold, prod_id
    FROM sales GROUP BY ALL
)"""

# rep_years: each rep's total and rank per year.
REP_YEARS = f"""
{DETAILED_SALES},
rep_years AS (
    SELECT year,
        row_number() OVER (PARTITION BY year ORDER BY sum(amount) DESC, rep_id)::INT AS rank,
        rep_id, first_name, last_name, territory, sum(amount)::BIGINT AS total_sold
    FROM sales GROUP BY year, rep_id, first_name, last_name, territory
)"""
