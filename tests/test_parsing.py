from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.dates import iso_date, month_label, with_calendar_columns
from tallyhouse.functions.parsing import (
    parse_key,
    parse_measure,
    parse_roster_key,
    parse_us_date,
)
from tests import brute_force
from tests.support import make_df, rows

INVALID_CASES = dict.fromkeys(
    [None, "", " ", "n/a", "١٢", "12\x1c", "\xa012", "12\x85", "1\t2"]
)

MEASURE_CASES = {
    "12.9": 12,
    "-12.9": -12,
    "-0.75": 0,
    " +120 ": 120,
    "\t12.5\r\n": 12,
    "\v-1.25e1\f": -12,
    ".5": 0,
    "5.": 5,
    "1e3": 1000,
    "1.25E+3": 1250,
    "1999e-3": 1,
    "0.00012e5": 12,
    "0." + "9" * 50: 0,
    "0" * 50 + "7": 7,
    "1" + "0" * 50 + "e-49": 10,
    "0e" + "9" * 400: 0,
    "1e-" + "9" * 400: 0,
    "9223372036854775807.9": 2**63 - 1,
    "-9.223372036854775808e18": -(2**63),
} | dict.fromkeys(
    [
        "9223372036854775808",
        "1e19",
        "1e" + "9" * 400,
        "$120",
        "120,50",
        "NaN",
        ".",
        "-",
        "1e",
        "e1",
    ]
    + ["1.2.3", "- 1", "1 2", "1d", "0x10", "Infinity", "+-1", "1.-5"]
)
DATE_CASES = {
    "1/5/2020": date(2020, 1, 5),
    " 02/29/2020 ": date(2020, 2, 29),
    "1/6/2020\t\n": date(2020, 1, 6),
    "10/10/1582": date(1582, 10, 10),
    "1/1/0001": date(1, 1, 1),
    "12/31/9999": date(9999, 12, 31),
} | dict.fromkeys(
    [
        "2/29/2100",
        "2/30/2020",
        "13/1/2020",
        "0/1/2020",
        "1/0/2020",
        "1/5/20",
        "1/5/02020",
    ]
    + ["001/5/2020", "1/1/0000", "1/5/2020 x", "2020-01-05", "\n1/5/2020", "1/5/2020/1"]
    + ["+1/5/2020"]
)
KEY_CASES = {"100": 100, "0100": 100, " 100 ": 100, "\t7\n": 7, "0": 0} | dict.fromkeys(
    ["r100", "-1", "+1", "1.0", "1 0", "9" * 19]
)
ROSTER_KEY_CASES = {"r100": 100, "r0100": 100, "100": 100} | dict.fromkeys(
    ["R100", "rr100", "r100b", "r", " r100", "r100 ", "r" + "9" * 19]
)
NUMBER_LIKE_PATTERN = r" ?[-+]?[0-9]{0,21}\.?[0-9]{0,21}(e-?[12]?[0-9])?"
DATE_LIKE_PATTERN = r"[01]?[0-9]/[0-3]?[0-9]/[0-9]{3,4} ?"


def parse_texts(spark, parse, texts):
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    return dict(rows(df.select("text", parse("text"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, expected",
    [
        (parse_measure, MEASURE_CASES),
        (parse_us_date, DATE_CASES),
        (parse_key, KEY_CASES),
        (parse_roster_key, ROSTER_KEY_CASES),
    ],
)
def test_parses_valid_inputs_and_returns_null_for_invalid(
    spark, configure, ansi, parse, expected
):
    configure(
        {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": "Pacific/Apia"}
    )
    assert (
        parse_texts(spark, parse, expected | INVALID_CASES) == expected | INVALID_CASES
    )


@pytest.mark.parametrize(
    "parse, exact, shape",
    [
        (parse_measure, brute_force.to_measure, NUMBER_LIKE_PATTERN),
        (parse_us_date, brute_force.to_date, DATE_LIKE_PATTERN),
    ],
)
@settings(max_examples=5)
@given(data=st.data())
def test_parsers_match_reference_on_random_inputs(spark, parse, exact, shape, data):
    texts = data.draw(
        st.lists(st.from_regex(shape, fullmatch=True), min_size=40, max_size=40)
    )
    assert parse_texts(spark, parse, texts) == {text: exact(text) for text in texts}


def test_calendar_attributes(spark):
    dates_df = make_df(
        spark, "txn_date DATE", [(date(2020, 3, 31),), (date(2020, 4, 1),)]
    )
    calendar_df = with_calendar_columns(dates_df).select(
        "*", month_label("txn_date"), iso_date("txn_date")
    )
    assert [row[1:] for row in rows(calendar_df)] == [
        (2020, "Q1", 3, "Mar 2020", "2020-03-31"),
        (2020, "Q2", 4, "Apr 2020", "2020-04-01"),
    ]
