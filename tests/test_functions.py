"""Unit tests for column functions. The malformed JSON is synthetic test data."""

import datetime
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.brute_force.values import date_text, exact, period_text, round_half_up
from tests.support import create_df
from wattledger.functions import amounts, arithmetic, dates, keys, strict_json, text


def apply_column_function(spark, function, values, sql_type="string") -> dict:
    input_df = create_df(
        spark, f"value {sql_type}", [{"value": value} for value in values]
    )
    return dict(input_df.select("value", function("value")).collect())


CASES = {
    amounts.read_amount: {
        "$1,250.00": 1250.0,
        "1.234.567,89 €": 1234567.89,
        "CHF 94'859.00": 94859.0,
        "740,00": 74000.0,
        "1.250,0": 1.25,
        "1e4": 14.0,
        ".5": 0.5,
        "12.": 12.0,
        "-5": -5.0,
        **dict.fromkeys(["", "-", ".", "n/a", "12-3", "1.2.3", None]),
    },
    dates.read_date: {
        "2024-02-31": "2024-02-31",
        "2024-9-5": "2024-09-05",
        "03/04/2024": "2024-04-03",
        "11/25/2024": "2024-11-25",
        "15.08.2024": "2024-08-15",
        "november 5, 2024": "2024-11-05",
        "31 October \t2024": "2024-10-31",
        "25/11/68": "2068-11-25",
        "25/11/69": "1969-11-25",
        **dict.fromkeys(
            [
                "31/02/2024",
                "Sept 5, 2024",
                "30 septembre 2024",
                "2024-11-25T10:00",
                "",
                None,
            ]
        ),
    },
    dates.read_period: {
        **dict.fromkeys(
            ["2024-09", "2024-09-31", "2024-9", "9/2024", "09-2024"], "2024-09"
        ),
        **dict.fromkeys(["September 2024", "SEP 2024"], "2024-09"),
        "2024-13": "2024-13",
        **dict.fromkeys(["13/2024", "Oktober 2024", "Q3 2024", None]),
    },
    dates.month_number: {
        "2024-12": 24299,
        "2025-01": 24300,
        **dict.fromkeys(["2024-13", "2024-1", "2024-01\n", ""]),
    },
    text.clean: {
        "\N{IDEOGRAPHIC SPACE}a  b\xa0\n": "a  b",
        " \t": None,
        "\x1f": "\x1f",
        None: None,
    },
    keys.record_key: {"A/B C": "A-B_C", " a ": "_a_"},
    keys.landing_key: {
        "../März (1).PDF": "raw/invoices/..März1.PDF",
        "?": "raw/invoices/",
    },
    keys.extension: {"a.tar.GZ": "gz", "a.": "", "v1.2/scan": "2/scan", "plain": None},
    keys.decode_key: {
        "a+b%2Bc": "a b+c",
        "%c3%A4%2541": "ä%41",
        "100%": "100%",
        "%zz%E4": "%zz\ufffd",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply_column_function(spark, function, CASES[function]) == CASES[function]


def test_date_and_period_parsing_matches_brute_force_for_all_combinations(spark):
    parts = [
        "0",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "69",
        "123",
        "0000",
        "0099",
        "2024",
        "May",
        "feb",
        "JUNE",
        "Sept",
    ]
    separators = ["-", "/", ".", " ", ",\t"]
    pairs = [
        first + separator + second
        for first, separator, second in product(parts, separators, parts)
    ]
    triples = [
        pair + separator + third
        for pair, separator, third in product(pairs, separators, parts)
    ]
    for function, reference_parser, values in (
        (dates.read_period, period_text, pairs),
        (dates.read_date, date_text, triples),
    ):
        expected = {value: reference_parser(value) for value in values}
        assert apply_column_function(spark, function, values) == {
            value: None if is_invalid else iso
            for value, (iso, is_invalid) in expected.items()
        }


def test_strict_json_accepts_only_a_single_valid_value(spark):
    valid = ['{"a": 1, "a": {"b": 1, "b": 2}}', " [1]\n", "null", '"]"']
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "1,2",
        "1,2]",
        "{}]",
        "{'a': 1}",
        "[1,]",
        "NaN",
        '"a\nb"',
        "",
        None,
    ]
    input_df = create_df(
        spark, "text string", [{"text": value} for value in valid + invalid]
    )
    parsed_df = strict_json.with_parsed_json(input_df, "parsed", "text").filter(
        "parsed IS NOT NULL"
    )
    assert {row.text for row in parsed_df.select("text").collect()} == set(valid)


def test_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    values = [
        rng.randrange(-(10**digits), 10**digits) / 1000
        for digits in range(1, 14)
        for _ in range(200)
    ]
    assert apply_column_function(spark, arithmetic.cents, values, "double") == {
        value: round_half_up(exact(value)) for value in values
    }


def test_cents_does_not_return_negative_zero(spark):
    assert (
        str(apply_column_function(spark, arithmetic.cents, [-0.001], "double")[-0.001])
        == "0.0"
    )


def test_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(2)
    values = [rng.randrange(-(10**9), 10**9) / 100 for _ in range(5000)]
    df = create_df(spark, "value double", [{"value": value} for value in values])
    sums = {
        df.repartition(num_partitions).agg(arithmetic.exact_sum("value")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert sums == {float(sum(map(exact, values), Decimal()))}


def test_sum_in_the_trillions_preserves_cent_precision(spark):
    rng = random.Random(3)
    values = [rng.randrange(10**11) / 100 for _ in range(100_000)]
    df = create_df(spark, "value double", [{"value": value} for value in values])
    total = arithmetic.exact_sum("value")
    sums = {
        result
        for num_partitions in (1, 3, 7)
        for result in df.repartition(num_partitions)
        .agg(total, arithmetic.cents(total))
        .first()
    }
    assert sums == {float(sum(map(exact, values), Decimal()))}


def test_exact_add_avoids_floating_point_error(spark):
    def subtract_offset(value):
        return arithmetic.exact_add(value, F.lit(-1000000.1))

    assert apply_column_function(
        spark, subtract_offset, [1000000.605, None], "double"
    ) == {1000000.605: 0.505, None: None}


def test_plain_decimal_omits_exponent_and_trailing_zeros(spark):
    expected = {
        1.0: "1",
        100.0: "100",
        0.9: "0.9",
        0.00002: "0.00002",
        25000000.0: "25000000",
        -1.5: "-1.5",
    }
    assert (
        apply_column_function(spark, amounts.plain_decimal, expected, "double")
        == expected
    )


def test_timestamps_are_formatted_in_utc_during_dst_gap(spark):
    timestamp = datetime.datetime(2025, 3, 9, 2, 30, 0, 120000)
    assert apply_column_function(
        spark, dates.iso_time, [timestamp], "timestamp_ntz"
    ) == {timestamp: "2025-03-09T02:30:00.120000+00:00"}
    assert apply_column_function(
        spark, dates.compact_time, [timestamp], "timestamp_ntz"
    ) == {timestamp: "20250309T023000Z"}
    instant = F.lit("2025-03-09 02:30:00.12Z").cast("timestamp")
    assert spark.range(1).select(dates.to_utc_ntz(instant)).first()[0] == timestamp


def test_reverse_order_keys_sort_descending(spark):
    values = ["", "a", "a\x00", "ab", "b", "é", "😀"]
    reversed_keys = apply_column_function(spark, text.reverse_order, values)
    assert sorted(values, key=reversed_keys.get) == values[::-1]
