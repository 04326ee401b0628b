"""Column expressions for speeds, speed bands, flow levels and ratios."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantrywatch.functions.columns import as_column

# Speed bands, fastest first, and their inclusive lower bounds in km/h. Note that medium is faster than normal.
SPEED_BANDS = ("high", "medium", "normal", "low")
SPEED_BAND_LOWER_BOUNDS = (120, 90, 60, 0)
HIGH_SPEED = SPEED_BAND_LOWER_BOUNDS[0]

# Flow levels, busiest first, and the passage count a road must exceed to reach each. The last level is the default.
FLOW_LEVELS = ("A LEVEL", "B LEVEL", "C LEVEL", "D LEVEL")
FLOW_LEVEL_THRESHOLDS = (170, 160, 150)


def parse_speed(text: Column | str) -> Column:
    """Parse an optional sign and one to nine ASCII digits as an integer speed; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[+-]?\d{1,9}\z"), text.try_cast("int"))


def parse_measured_speed(text: Column | str) -> Column:
    """Parse like ``parse_speed``, but return null for negative values, the stations' sentinel for 'not measured'."""
    text = as_column(text)
    return F.when(text.rlike(r"\A(?:\+?\d{1,9}|-0{1,9})\z"), text.try_cast("int"))


def speed_band(
    speed: Column | str, lower_bounds: Sequence[int] = SPEED_BAND_LOWER_BOUNDS
) -> Column:
    """Return the band name for a speed, or null if it is below the lowest bound."""
    speed = as_column(speed)
    return F.coalesce(
        *(
            F.when(speed >= bound, band)
            for band, bound in zip(SPEED_BANDS, lower_bounds, strict=True)
        )
    )


def flow_level(
    car_count: Column | str, thresholds: Sequence[int] = FLOW_LEVEL_THRESHOLDS
) -> Column:
    """Return the flow level for a passage count."""
    car_count = as_column(car_count)
    cases = (
        F.when(car_count > threshold, level)
        for level, threshold in zip(FLOW_LEVELS[:-1], thresholds, strict=True)
    )
    return F.coalesce(*cases, F.lit(FLOW_LEVELS[-1]))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to two decimals, or null unless ``denominator`` is positive.

    Integer arithmetic avoids floating-point error on ties: 29/200 gives 0.15, although the nearest double is below 0.145.
    """
    return F.when(
        denominator > 0,
        F.call_function("div", numerator * 200 + denominator, denominator * 2) / 100,
    )
