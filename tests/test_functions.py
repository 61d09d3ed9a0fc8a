"""Table-driven tests for column expressions. All malformed strings are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from coverlake.functions.codes import decode_indicator, enterprise_size, initial
from coverlake.functions.dates import has_date_shape, repair_date, text_shape
from coverlake.functions.fields import split_fields
from coverlake.functions.money import convert_at_rate, total
from coverlake.functions.parsing import read_date, read_integer, read_number
from tests.support import collect_sorted_rows, settings


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        input_df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, value {data_type}"
        )
        results = [
            row[1]
            for row in collect_sorted_rows(
                input_df.select("place", column_fn(F.col("value")))
            )
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def unparseable_cases(*values):
    return dict.fromkeys([*values, "", " ", None])


def test_parses_integers(check, either_ansi_mode):
    valid = {"0042": 42, " 12\t": 12, "+3": 3, "-4": -4, "12.7": 12, "-0.9": 0, "5.": 5}
    boundaries = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "000000000000000000007": 7,
    }
    short = {"0": 0, "000": 0, "1": 1, "02": 2}
    overflow = unparseable_cases(
        "2147483648", "-2147483649", "9999999999", "10000000000"
    )
    invalid = unparseable_cases(
        ".5", "1e3", "12d", "1 2", "50-99", "１２", "12\x00", "1.2.3"
    )
    check(read_integer, valid | boundaries | short | overflow | invalid)


def test_parses_numbers(check, either_ansi_mode):
    valid = {
        "12.50": 12.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
        " +7\n": 7.0,
        "9e14": 9e14,
    }
    invalid = unparseable_cases(
        "1e15", "-1e15", "1e999", "NaN", "Infinity", "1,5", "12d", "0x1p3", "."
    )
    check(read_number, valid | invalid)


def test_parses_dates(check, either_ansi_mode):
    leap_day = date(2024, 2, 29)
    full_dates = dict.fromkeys(
        ["2024-02-29", " 2024-2-29\n", "2024-02-29T10", "2024-02-29 x"], leap_day
    )
    partial_dates = {"2024": date(2024, 1, 1), "2024-7": date(2024, 7, 1)}
    invalid_dates = unparseable_cases(
        "2023-02-29", "2023-13-01", "0000-01-01", "12024-01-01", "+2024-01-01"
    )
    unsupported_formats = unparseable_cases(
        "29-02-2024", "2024/02/29", "20240229", "2024-02-291", "2024-02 x"
    )
    check(read_date, full_dates | partial_dates | invalid_dates | unsupported_formats)


def test_has_date_shape_checks_format_only(check):
    passing = ["2023-12-31", "1999-09-09", "2024-02-29", "2023-13-01", "2023-02-30", ""]
    failing = [
        "invalid-date",
        "2023/12/31",
        "2010-05-111",
        "2023-1-05",
        "2023-12-31\n",
        " ",
    ]
    check(
        has_date_shape,
        {text: text in passing for text in passing + failing} | {None: None},
    )


def test_repair_date_truncates_to_ten_characters(check):
    truncated = {
        "2010-05-111": "2010-05-11",
        "invalid-date": "invalid-da",
        "😀" * 11: "😀" * 10,
    }
    check(
        repair_date,
        truncated | {text: text for text in ("2010-05-11", "2023/12/31", "", None)},
    )


def test_text_shape_masks_digits_and_ascii_letters(check):
    check(
        text_shape,
        {"2010-05-11": "9999-99-99", "11 May é": "99 aaa é", "": "", None: None},
    )


def test_enterprise_size_bands(check):
    bands = {-1: "S", 0: "S", 99: "S", 100: "M", 999: "M", 1000: "L", None: "L"}
    check(enterprise_size, bands, "int")


def test_decodes_indicators_and_extracts_initials(check):
    check(
        decode_indicator,
        {"Y": True, "N": False} | unparseable_cases("y", "Yes", "Maybe", "Y "),
    )
    check(
        initial, {"Yes": "Y", "no": "n", " No": " ", "👍 ok": "👍", "": "", None: None}
    )


def test_conversion_rounds_half_away_from_zero(check):
    cases = {1.005: 1.01, -1.005: -1.01, 2.675: 2.68, 1.004: 1.0, None: None}
    check(lambda amount: convert_at_rate(amount, F.lit(1.0)), cases, "double")


def test_total_uses_decimal_arithmetic(spark):
    amounts_df = spark.createDataFrame(
        [(0.1,), (0.2,), (9e14,), (None,), (-9e14,)], "amount double"
    )
    assert amounts_df.agg(total("amount")).first()[0] == 0.3


def test_splits_delimited_lines_into_fields(check):
    lines = {
        "a;b\r": ["a", "b"],
        ";; c ": ["", "", " c "],
        '"a;b";"";c': ["a;b", "", "c"],
        'a,b;"c"\r': ["a,b", "c"],
    }
    check(lambda line: split_fields(line, ";"), lines)
