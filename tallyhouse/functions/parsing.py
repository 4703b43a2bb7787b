"""Parse feed strings into typed values. Invalid input yields null, not an error, even in ANSI mode.

Each function takes a column name. Only ASCII digits are accepted. Surrounding spaces are ignored,
as are tabs and line breaks unless they precede a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"' \t\n\u000B\u000C\r'"
_US_DATE = r"r'\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\s*\z'"
_DIGITS = r"r'\A\s*[0-9]+\s*\z'"
_PLAIN_DECIMAL = r"r'\A\s*[+-]?[0-9]++\.?[0-9]*\s*\z'"
_ANY_DECIMAL = r"r'\A\s*[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z'"
_ROSTER_KEY = r"r'\Ar?[0-9]+\z'"
_BIGINT_DIGITS = 19


def parse_us_date(column: str) -> Column:
    """Parse a valid month/day/year date with a four-digit year.

    Casting from year-month-day makes the result independent of session time zone and parser policy.
    """
    year = f"left(substring_index({column}, '/', -1), 4)"
    month_and_day = f"replace(substring_index(ltrim({column}), '/', 2), '/', '-')"
    return F.expr(f"""
        CASE WHEN {column} RLIKE {_US_DATE}
             THEN try_cast(concat({year}, '-', {month_and_day}) AS DATE) END
    """)


def parse_measure(column: str) -> Column:
    """Parse a decimal with optional sign and exponent as a BIGINT, truncating toward zero.

    Truncation is done on the string because casting through a double or a decimal would round
    0.99999999999999999999 to 1.
    """
    trimmed = f"btrim({column}, {_WHITESPACE})"
    digits = f"replace(regexp_extract({trimmed}, '^[-+0.]*([0-9.]*)', 1), '.', '')"
    mantissa = f"substring_index(replace({trimmed}, 'E', 'e'), 'e', 1)"
    fraction = f"IF(contains({column}, '.'), substring_index({mantissa}, '.', -1), '')"
    exponent = f"double(regexp_extract(concat({column}, 'e0'), '[eE]([-+0-9]+)', 1))"
    integer_length = f"length({digits}) - length({fraction}) + {exponent}"
    clamped_length = f"int(least(greatest({integer_length}, 0), {_BIGINT_DIGITS + 1}))"
    signed_zero = f"IF(startswith({trimmed}, '-'), '-0', '0')"
    return F.expr(f"""
        try_cast(CASE WHEN {column} RLIKE {_PLAIN_DECIMAL} THEN substring_index({column}, '.', 1)
                      WHEN {column} RLIKE {_ANY_DECIMAL}
                      THEN concat({signed_zero}, rpad({digits}, {clamped_length}, '0')) END AS BIGINT)
    """)


def parse_key(column: str) -> Column:
    """Parse a digits-only key: '0100' yields 100 and 'r100' yields null."""
    return F.expr(
        f"CASE WHEN {column} RLIKE {_DIGITS} THEN try_cast({column} AS BIGINT) END"
    )


def parse_roster_key(column: str) -> Column:
    """Parse a roster key such as 'r100': an optional lowercase 'r', then digits, with no spaces."""
    return F.expr(f"""
        CASE WHEN {column} RLIKE {_ROSTER_KEY}
             THEN try_cast(trim(LEADING 'r' FROM {column}) AS BIGINT) END
    """)
