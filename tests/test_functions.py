"""Tests for column expressions against hand-computed expected values."""

import hashlib
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, struct

from clinicmart.functions import amounts, bands, base, cleaning, dates, draws, text
from clinicmart.runtime.literals import create_literal_table

NAN = float("nan")

# Each case is (column function, input data type, {input: expected result}).
CASES = {
    "whole numbers": (
        lambda value: cleaning.parse_whole_number(value, "int"),
        "string",
        {
            "29": 29,
            " 29.0 ": 29,
            "-0": 0,
            "+7.": 7,
            "2e1": 20,
            "3.7": None,
            "2147483648": None,
            "\t1": None,
            "1\n": None,
        },
    ),
    "long ids keep their digits": (
        cleaning.parse_whole_number,
        "string",
        {"9007199254740993.0": 9007199254740993},
    ),
    "decimals": (
        cleaning.parse_number,
        "string",
        {
            " -1.5e2 ": -150.0,
            ".5": 0.5,
            "NaN": None,
            "Infinity": None,
            "12d": None,
            "$310.00": None,
            "1,240.50": None,
        },
    ),
    "truncation": (
        cleaning.parse_truncated_int,
        "string",
        {"3.9": 3, "-3.9": -3, "1e10": None, "n/a": None},
    ),
    "booleans": (
        cleaning.parse_boolean,
        "string",
        {"1": True, "tRuE": True, "yes": False, " true": False, None: None},
    ),
    "no-shows": (
        cleaning.is_no_show,
        "string",
        {"Yes": True, "yes": False, "Yes ": False, None: False},
    ),
    "clamping": (
        lambda value: cleaning.clamp(value, 0, 10),
        "int",
        {-1: 0, 5: 5, 11: 10, None: None},
    ),
    "cents": (
        amounts.cents,
        "double",
        {0.29: 29, -1.1: -110, NAN: 0, float("inf"): 0, None: 0},
    ),
    "ties go to even after scaling in binary": (
        lambda value: amounts.round_half_even(value, 2),
        "double",
        {0.125: 0.12, 0.545: 0.55, 0.575: 0.57, 1.015: 1.01, 2.675: 2.68},
    ),
    "times": (
        dates.parse_time,
        "string",
        {
            "2024-02-29": datetime(2024, 2, 29),
            "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
            "2023-04-01T23:59:59Z": datetime(2023, 4, 1, 23, 59, 59),
            **dict.fromkeys(
                [
                    "2023-02-29",
                    "0000-01-01",
                    "2023-04",
                    "2023-04-01Z",
                    "2023-04-01 10:00",
                    "2023-04-01\n",
                    "",
                ]
            ),
        },
    ),
    "months": (
        lambda value: dates.month_label(dates.parse_month(value) + 1),
        "string",
        {"2023-12": "2024-01", "2023-13": None, "2024/03": None, "2023-4": None},
    ),
    "lead time bands are closed on the right": (
        bands.lead_time_bucket,
        "int",
        {
            -1: "nan",
            None: "Same day",
            0: "Same day",
            7: "1–7 days",
            30: "8–30 days",
            31: "30+ days",
            10000: "nan",
        },
    ),
    "age bands": (
        bands.age_band,
        "int",
        {17: "nan", 18: "18–29", 44: "30–44", 45: "45–59", 120: "60+", 121: "nan"},
    ),
    "age segments are open": (
        bands.age_segment,
        "int",
        {-1: "18-29", 30: "30-44", 59: "45-59", 999: "60+", None: "60+"},
    ),
    "value tiers": (
        bands.value_tier,
        "int",
        {
            4: "Lost",
            5: "At-Risk",
            6: "At-Risk",
            7: "Loyalist",
            9: "Loyalist",
            10: "Champion",
            None: None,
        },
    ),
    "labels": (
        text.capitalize,
        "string",
        {"ultra PREMIUM": "Ultra premium", "élite": "Élite", "": "", None: None},
    ),
    "keys are never cut": (
        lambda value: text.surrogate_key("P", value, 5),
        "bigint",
        {7: "P00007", 123456: "P123456", None: None},
    ),
    "a point on a bound belongs to the earlier item": (
        lambda value: draws.weighted_choice(
            value,
            dict(enumerate((1.6, 1.8, 1.0, 1.0, 0.9, 1.7), 1)),
            draws.HASH_BUCKETS,
        ),
        "int",
        {
            0: 1,
            20000: 1,
            20001: 2,
            42500: 2,
            55000: 3,
            67500: 4,
            78750: 5,
            78751: 6,
            99999: 6,
        },
    ),
    "ranges never count down": (
        lambda value: base.number_range(2, value),
        "int",
        {1: None, 2: [2], 4: [2, 3, 4]},
    ),
}


def evaluate(spark, column_fn, data_type, values):
    df = create_literal_table(
        spark, ([value] for value in values), f"value {data_type}"
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    column_fn, data_type, expected = CASES[case]
    assert evaluate(spark, column_fn, data_type, expected) == list(expected.values())


def test_hash_bucket_uses_full_digest(spark):
    keys = [str(i * 7919) for i in range(500)] + ["nan", "1.0", "é"]
    expected = [
        int.from_bytes(hashlib.md5(key.encode()).digest()) % 100_000 for key in keys
    ]
    assert evaluate(spark, draws.hash_bucket, "string", keys) == expected


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    (parts,) = evaluate(
        spark,
        lambda day: struct(*dates.calendar_parts(day).values()),
        "date",
        [date(2021, 1, 1)],
    )
    assert tuple(parts) == (
        date(2021, 1, 1),
        2021,
        1,
        "Jan",
        "Q1",
        "2021-01",
        53,
        "Friday",
    )


def test_lead_days_apply_floor_before_abs(spark):
    booking_times = [
        datetime(2023, 3, 13, 9),
        datetime(2023, 3, 12, 9),
        datetime(2023, 3, 12),
        None,
    ]
    lead_days = partial(
        dates.booking_lead_days, appointment=dates.start_of_day(date(2023, 3, 13))
    )
    assert evaluate(spark, lead_days, "timestamp_ntz", booking_times) == [1, 0, 1, 0]
    assert evaluate(
        spark, partial(lead_days, calendar_days=True), "timestamp_ntz", booking_times
    ) == [0, 1, 1, 0]


def test_strict_parsing_error_includes_invalid_value(spark):
    assert evaluate(
        spark, lambda _: dates.parse_time_strictly("value"), "string", ["", None]
    ) == [None, None]
    with pytest.raises(Exception, match="Unreadable time in value: 31/12/2023"):
        evaluate(
            spark,
            lambda _: dates.parse_time_strictly("value"),
            "string",
            ["31/12/2023"],
        )


def test_sum_dollars_avoids_floating_point_error(spark):
    assert evaluate(
        spark, amounts.sum_dollars, "double", [1e12, *[0.1] * 10, -1e12, NAN, None]
    ) == [1.0]
