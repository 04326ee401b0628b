"""Common row filters and column projections used by the analyses."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.functions.times import (
    MAX_ROLLOVER,
    parse_day,
    parse_time,
    day_start_seconds,
)
from gantrywatch.schemas import DETAIL_FIELDS


def filter_date_range(passages: DataFrame, start: str, end: str) -> DataFrame:
    """Keep passages whose ``date`` is between ``start`` and ``end`` inclusive, compared as strings."""
    return passages.where(F.col("date").between(start, end))


def filter_area(passages: DataFrame, *area_ids: str) -> DataFrame:
    """Keep passages in the given areas."""
    return passages.where(F.col("area_id").isin(*area_ids))


def filter_monitors(passages: DataFrame, monitor_ids: Collection[str]) -> DataFrame:
    """Keep passages at the given monitors."""
    return passages.where(F.col("monitor_id").isin(list(monitor_ids)))


def filter_cars(passages: DataFrame, cars: Collection[str]) -> DataFrame:
    """Keep passages with the given plates."""
    return passages.where(F.col("car").isin(list(cars)))


def select_detail_columns(passages: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the remaining passage columns stored in result tables."""
    return passages.select(
        *leading_columns,
        *(field for field in DETAIL_FIELDS if field not in leading_columns)
    )


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of ``columns`` is null or empty."""
    for column in columns:
        df = df.where(F.col(column) != "")
    return df


def filter_valid_time(passages: DataFrame, *required_columns: str) -> DataFrame:
    """Keep passages with non-empty ``required_columns`` and a valid ``action_time``, parsed into ``second``."""
    parsed = with_columns_no_pushdown(
        filter_non_empty(passages, *required_columns), second=parse_time("action_time")
    )
    return parsed.where(F.col("second").isNotNull())


def filter_time_range(
    passages: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    *required_columns: str
) -> DataFrame:
    """Apply ``filter_valid_time`` within an inclusive date range. String bounds let the scan skip other rows unparsed."""
    end_exclusive = end_date + datetime.timedelta(days=1)
    raw_time = F.col("action_time")
    prefiltered = passages.where(
        (raw_time >= str(start_date - MAX_ROLLOVER)) & (raw_time < str(end_exclusive))
    )
    return filter_valid_time(prefiltered, *required_columns).where(
        F.col("second").between(
            day_start_seconds(start_date), day_start_seconds(end_exclusive) - 1
        )
    )


def filter_valid_date(passages: DataFrame, *required_columns: str) -> DataFrame:
    """Keep passages with non-empty ``required_columns`` and a valid ``date``, parsed into ``day``."""
    return with_columns_no_pushdown(
        filter_non_empty(passages, *required_columns), day=parse_day("date")
    ).where(F.col("day").isNotNull())
