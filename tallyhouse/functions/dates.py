"""Calendar attributes of sales and facts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarter_label(month: str = "month") -> Column:
    """Return the quarter label ('Q1' to 'Q4') for a month number."""
    return F.expr(f"concat('Q', ({month} + 2) DIV 3)")


def month_start(year: str = "year", month: str = "month") -> Column:
    return F.expr(f"make_date({year}, {month}, 1)")


def month_label(date_col: str) -> Column:
    """Format a date as a label such as 'Jan 2020', in English regardless of locale."""
    return F.expr(
        f"concat(monthname({date_col}), ' ', lpad(CAST(year({date_col}) AS STRING), 4, '0'))"
    )


def month_index(date_col: str) -> Column:
    """Return the number of months since the start of year 0, for calendar month arithmetic."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def iso_date(date_col: str) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return F.expr(f"CAST({date_col} AS STRING)")


def in_years(years: Iterable[int], date_col: str = "txn_date") -> Column:
    """Build a year predicate from date ranges so that Parquet and JDBC scans can push it down."""
    ranges = [
        f"{date_col} BETWEEN DATE'{year:04d}-01-01' AND DATE'{year:04d}-12-31'"
        for year in years
    ]
    return F.expr(" OR ".join(ranges) or "false")


def with_calendar_columns(sales: DataFrame, date_col: str = "txn_date") -> DataFrame:
    """Add the ``year``, ``quarter`` and ``month`` of each sale."""
    return sales.withColumns(
        {
            "year": F.year(date_col),
            "quarter": quarter_label(f"month({date_col})"),
            "month": F.month(date_col),
        }
    )
