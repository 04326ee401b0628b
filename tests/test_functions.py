"""Tests for column expressions on boundary and invalid values."""

import datetime

from pyspark.sql import functions as F

from gantrywatch.functions import lines, measures, packed, text, times
from tests.rows import frame


def assert_maps(spark, expression, expected: dict, data_type: str = "string") -> None:
    df = frame(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", expression).collect()) == expected


def second(timestamp: str) -> int:
    return int(datetime.datetime.fromisoformat(f"{timestamp}+00:00").timestamp())


def test_parse_time_requires_exact_format_and_rolls_over_hours(spark):
    valid = {
        "2024-03-10 02:30:00": second("2024-03-10 02:30:00"),
        "2024-02-28 25:10:00": second("2024-02-29 01:10:00"),
        "2024-12-31 99:59:59": second("2025-01-04 03:59:59"),
        "1969-12-31 23:59:59": -1,
        "0001-01-01 00:00:00": second("0001-01-01 00:00:00"),
    }
    invalid = [
        None,
        "",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30",
        "2024-03-10 02:60:00",
        "2024-03-10 02:30:60",
    ]
    invalid += [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-03-10 02:30:00\n",
        " 2024-03-10 2:30:00",
        "２024-03-10 02:30:00",
    ]
    assert_maps(spark, times.parse_time("value"), valid | dict.fromkeys(invalid))


def test_date_parsers_return_null_for_invalid_dates(spark):
    leap_day = datetime.date(2024, 2, 29)
    assert_maps(
        spark,
        times.parse_day("value"),
        {
            "2024-02-29": leap_day,
            "2023-02-29": None,
            "2024-2-29": None,
            "2024-02-29 ": None,
        },
    )
    assert_maps(
        spark,
        times.parse_day_key("value"),
        {"20240229": leap_day, "20241301": None, "202402290": None, None: None},
    )


def test_last_time_range_of_day_ends_on_next_day(spark):
    before_midnight = second("2018-06-27 23:58:07")
    keys = F.array(
        *(
            key("value")
            for key in (
                times.day_key,
                times.hour_key,
                times.minute_key,
                times.range_key,
                times.time_text,
            )
        )
    )
    expected = [
        "20180627",
        "2018-06-27_23",
        "201806272358",
        "2018-06-27 23:55~2018-06-28 00:00",
        "2018-06-27 23:58:07",
    ]
    assert_maps(spark, keys, {before_midnight: expected}, "bigint")


def test_speeds_parse_as_signed_integers(spark):
    invalid = dict.fromkeys(
        [None, "", "N/A", "72.5", " 72", "72\n", "7２", "1234567890", "+"]
    )
    assert_maps(
        spark, measures.parse_speed("value"), {"0072": 72, "+5": 5, "-1": -1, **invalid}
    )
    assert_maps(
        spark,
        measures.parse_measured_speed("value"),
        {"0072": 72, "-0": 0, "-1": None, **invalid},
    )


def test_speed_band_lower_bounds_are_inclusive(spark):
    bands = {
        -1: None,
        0: "low",
        59: "low",
        60: "normal",
        89: "normal",
        90: "medium",
        119: "medium",
        120: "high",
        None: None,
    }
    assert_maps(spark, measures.speed_band("value"), bands, "int")


def test_flow_level_lower_bounds_are_exclusive(spark):
    levels = {150: "D", 151: "C", 160: "C", 161: "B", 170: "B", 171: "A"}
    assert_maps(
        spark,
        measures.flow_level("value"),
        {count: f"{level} LEVEL" for count, level in levels.items()},
        "int",
    )


def test_rounded_ratio_rounds_half_up(spark):
    assert_maps(
        spark,
        measures.rounded_ratio(F.lit(29), F.col("value")),
        {200: 0.15, 87: 0.33, 29: 1.0, 0: None, None: None},
        "bigint",
    )


def test_zero_pad_does_not_truncate(spark):
    assert_maps(
        spark,
        text.zero_pad("value", 4),
        {"7": "0007", "1234": "1234", "123456": "123456", None: None},
    )


def test_with_field_replaces_only_first_occurrence(spark):
    expected = {
        "a=1|b=2|a=3": "a=9|b=2|a=3",
        "|b|a|": "|b|a=9|",
        "aa=1|a=1=2": "aa=1|a=9",
        "A=1": "A=1",
        "": "",
        None: None,
    }
    assert_maps(spark, packed.with_field("value", "a", F.lit(9)), expected)


def test_to_line_preserves_field_count(spark):
    assert_maps(
        spark,
        lines.to_line(["value", "value"]),
        {None: "\t", ' "a\tb\r\n': ' "a b  \t "a b  '},
    )
