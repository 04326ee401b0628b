"""Column expressions for dates and timestamps.

All times are UTC. Timestamps are represented internally as integer Unix epoch seconds, and every key is
derived from them arithmetically, so no result depends on the session time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantrywatch.functions.columns import as_column

MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The largest accepted hour, 99, rolls over this many days past the timestamp's date part.
MAX_ROLLOVER = datetime.timedelta(days=4)

# All invalid dates share one partition, so bad data cannot inflate the number of partition directories.
FALLBACK_PARTITION = "other"

_DAY_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK_PATTERN = r" \d\d:[0-5]\d:[0-5]\d"
_ZERO_TO_59 = " ".join(f"{number:02}" for number in range(60))


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DAY_PATTERN + r"\z"), text.try_cast("date"))


def parse_day_key(text: Column | str) -> Column:
    """Parse a date in strict ``yyyyMMdd`` format; return null if invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(F.length(text) == 8, parse_day(iso_date))


def day_partition(text: Column | str) -> Column:
    """Return the partition value for a date string: the date itself if valid, otherwise ``FALLBACK_PARTITION``."""
    return F.when(parse_day(text).isNotNull(), as_column(text)).otherwise(
        FALLBACK_PARTITION
    )


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format to epoch seconds; return null if invalid.

    Hours from 24 to 99 roll over into later days. Only those rare values fall back to field-by-field parsing.
    """
    text = as_column(text)
    cast_seconds = (
        text.try_cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("long")
    epoch_day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    rollover_seconds = epoch_day * DAY + hours * HOUR + minutes * MINUTE + seconds
    return F.when(
        text.rlike(_DAY_PATTERN + _CLOCK_PATTERN + r"\z"),
        F.coalesce(cast_seconds, rollover_seconds),
    )


def day_start_seconds(day: datetime.date) -> int:
    """Return the start of a day in epoch seconds."""
    return (day - datetime.date(1970, 1, 1)).days * DAY


def floor_to_period(second: Column | str, period: int) -> Column:
    """Round epoch seconds down to the start of their clock-aligned window of ``period`` seconds."""
    return as_column(second) - F.pmod(second, F.lit(period))


def day_of(second: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(F.floor(as_column(second) / DAY).cast("int"))


def hour_of(second: Column | str) -> Column:
    """Extract the hour of the day, 0 to 23, from epoch seconds."""
    return (F.pmod(second, F.lit(DAY)) / HOUR).cast("int")


def is_weekend(second: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or a Sunday."""
    return F.weekday(day_of(second)) >= 5


def day_key(second: Column | str) -> Column:
    """Format epoch seconds as ``yyyyMMdd``."""
    return F.replace(_format_day(second), F.lit("-"), F.lit(""))


def hour_key(second: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd_HH``."""
    return F.concat(
        _format_day(second), F.lit("_"), _format_two_digits(hour_of(second))
    )


def minute_key(second: Column | str) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmm``."""
    return F.concat(
        day_key(second),
        _format_two_digits(hour_of(second)),
        _format_two_digits(_minute_of(second)),
    )


def range_key(second: Column | str, minutes: int = 5) -> Column:
    """Format a timestamp's clock-aligned window as ``yyyy-MM-dd HH:mm~yyyy-MM-dd HH:mm``, end exclusive."""
    start = floor_to_period(second, minutes * MINUTE)
    return F.concat(
        _format_minute(start), F.lit("~"), _format_minute(start + minutes * MINUTE)
    )


def time_text(second: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(
        _format_minute(second),
        F.lit(":"),
        _format_two_digits(F.pmod(second, F.lit(MINUTE))),
    )


def _format_day(second: Column | str) -> Column:
    return day_of(second).cast("string")


def _minute_of(second: Column | str) -> Column:
    return (F.pmod(second, F.lit(HOUR)) / MINUTE).cast("int")


def _format_minute(second: Column | str) -> Column:
    hour = _format_two_digits(hour_of(second))
    minute = _format_two_digits(_minute_of(second))
    return F.concat(_format_day(second), F.lit(" "), hour, F.lit(":"), minute)


def _format_two_digits(value: Column) -> Column:
    """Zero-pad a value from 0 to 59 using a constant array lookup, which is several times faster than formatting."""
    return F.get(F.split(F.lit(_ZERO_TO_59), " "), value.cast("int"))
