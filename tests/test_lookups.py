"""Tests for exchange rate and secured flag lookups on small sets of positions."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from coverlake.functions.codes import decode_indicator
from coverlake.operators.flags import SecuredFlags
from coverlake.operators.joins import join_lookup
from coverlake.operators.rates import price, price_at_latest_rate, price_strictly
from coverlake.sources.tables import SCHEMAS, as_ddl
from tests.support import (
    NO_BROADCAST_CONF,
    flag_row,
    collect_sorted_rows,
    settings,
    make_input_df,
)

FRIDAY = date(2024, 3, 1)
SATURDAY = date(2024, 3, 2)
MONDAY = date(2024, 3, 4)

RATES = [
    ("USD", 0.95, FRIDAY),
    ("GBP", 1.18, FRIDAY),
    ("GBP", 1.15, MONDAY),
    ("JPY", 0.0068, MONDAY),
    ("CHF", 0.98, FRIDAY),
    ("CHF", 1.02, FRIDAY),
    ("CHF", 0.0, MONDAY),
    ("NOK", None, FRIDAY),
    (None, 2.0, None),
]

# Each case is a position and its expected EUR amounts for lenient, strict and latest-rate conversion.
CONVERSIONS = [
    ((100.0, "USD", FRIDAY), [95.0], 95.0, 95.0),
    ((200.0, "GBP", MONDAY), [230.0], 230.0, 230.0),
    ((200.0, "GBP", SATURDAY), [200.0], None, 236.0),
    ((500.0, "JPY", MONDAY), [3.4], 3.4, 3.4),
    ((500.0, "JPY", FRIDAY), [500.0], None, None),
    ((300.125, "EUR", FRIDAY), [300.125], 300.125, 300.125),
    ((250.0, "SEK", FRIDAY), [250.0], None, None),
    ((100.0, "usd", FRIDAY), [100.0], None, None),
    ((1000.0, "CHF", FRIDAY), [980.0, 1020.0], 1020.0, 1020.0),
    ((1000.0, "CHF", MONDAY), [0.0], None, 1020.0),
    ((7.0, "NOK", FRIDAY), [7.0], None, None),
    ((7.0, None, None), [7.0], None, None),
    ((None, "USD", FRIDAY), [None], None, None),
]


def converted(spark, convert):
    positions_df = spark.createDataFrame(
        [(case_id, *position) for case_id, (position, *_) in enumerate(CONVERSIONS)],
        "case int, original_amount double, original_currency string, snapshot_date date",
    )
    rate_rows = [(row_id, *rate) for row_id, rate in enumerate(RATES)]
    rates_df = spark.createDataFrame(rate_rows, as_ddl(SCHEMAS["exchange_rates"]))
    return [
        amount
        for _, amount in collect_sorted_rows(
            convert(positions_df, rates_df).select("case", "amount_eur")
        )
    ]


def test_lenient_conversion_keeps_amount_when_daily_rate_is_missing(spark):
    assert converted(spark, price) == [
        amount for case in CONVERSIONS for amount in case[1]
    ]


def test_strict_conversion_returns_single_amount_or_null(spark):
    assert converted(spark, price_strictly) == [case[2] for case in CONVERSIONS]


def test_latest_rate_conversion_only_forward_fills(spark):
    assert converted(spark, price_at_latest_rate) == [case[3] for case in CONVERSIONS]


def test_lookups_support_custom_column_names(spark):
    invoices_df = spark.createDataFrame(
        [("c1", 100.0, "USD", FRIDAY), ("c2", 5.0, "EUR", FRIDAY)],
        ["who", "net", "unit", "due"],
    )
    rates_df = spark.createDataFrame(
        [(0, *RATES[0])], as_ddl(SCHEMAS["exchange_rates"])
    )
    lookup_df = spark.createDataFrame([("c1", "Y")], ["who", "insured"])
    joined_df = join_lookup(
        price(invoices_df, rates_df, "net", "unit", "due"), lookup_df, ["who"]
    )
    enriched_df = joined_df.select(
        "who", "amount_eur", decode_indicator(F.col("insured"))
    )
    assert collect_sorted_rows(enriched_df) == [("c1", 95.0, True), ("c2", 5.0, None)]


def clients(spark, client_numbers):
    return spark.createDataFrame(list(zip(client_numbers)), "client_number int")


def test_flags_decode_to_true_false_or_null(spark):
    flag_rows = [
        flag_row(1, "Y"),
        flag_row("001", "Y"),
        flag_row(2, "N"),
        flag_row(3, "Maybe"),
        flag_row("x", "Y"),
    ]
    flags = SecuredFlags(make_input_df(spark, "secured_flags", flag_rows))
    flagged_df = flags.attach(clients(spark, [None, 1, 2, 3, 4]))
    assert collect_sorted_rows(flagged_df) == [
        (None, None),
        (1, True),
        (2, False),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    "joins", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_packed_flags_match_dict_lookup(spark, joins):
    boundary_values = [
        -(2**31),
        -513,
        -512,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        511,
        512,
        2**31 - 1,
    ]
    client_numbers = sorted({*boundary_values, *range(400, 700)})
    rng = random.Random(3)
    raw_flags = {
        number: rng.sample(["Y", "N", "y", None], rng.randrange(4))
        for number in client_numbers
    }
    raw_flags.update(dict.fromkeys(boundary_values, ["Y"]))
    flag_rows = [
        flag_row(number, flag)
        for number in client_numbers
        for flag in raw_flags[number]
    ] * 2
    flag_to_bool = {"Y": True, "N": False}

    with settings(spark, joins):
        flags = SecuredFlags(make_input_df(spark, "secured_flags", flag_rows))
        all_rows = collect_sorted_rows(flags.attach(clients(spark, client_numbers)))
        consensus_rows = collect_sorted_rows(
            flags.attach_agreed(clients(spark, client_numbers))
        )

    assert Counter(all_rows) == Counter(
        (number, flag_to_bool.get(flag))
        for number in client_numbers
        for flag in raw_flags[number] or [None]
    )
    assert consensus_rows == [
        (number, flag_to_bool.get("".join(flag_to_bool.keys() & raw_flags[number])))
        for number in client_numbers
    ]
