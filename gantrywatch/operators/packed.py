"""DataFrame operations on packed strings: the delimited key-value records and count lists in status reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.packed import count_list, with_field
from gantrywatch.functions.text import parse_count
from gantrywatch.operators.filters import filter_non_empty
from gantrywatch.operators.health import registry_summary


def unpack_fields(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Parse a packed column into one row per key and ``field``, with its first value, last value and count.

    Tokens without exactly one ``=`` and a non-empty value are ignored. ``df`` must have one row per key.
    """
    tokens = df.select(
        *keys, F.posexplode(F.split(column, r"\|")).alias("position", "piece")
    )
    pairs = tokens.withColumn("pair", F.split("piece", "=")).where(
        F.array_size("pair") == 2
    )
    fields = filter_non_empty(
        pairs.withColumns({"field": F.get("pair", 0), "text": F.get("pair", 1)}), "text"
    )
    return fields.groupBy(*keys, "field").agg(
        F.min_by("text", "position").alias("first_text"),
        F.max_by("text", "position").alias("last_text"),
        F.count("*").cast("int").alias("occurrences"),
    )


def update_packed_field(
    df: DataFrame, column: str, key: str, value: Column
) -> DataFrame:
    """Update every occurrence of a field in a packed column, and flag modified rows in ``changed``."""
    updated = with_field(column, key, value)
    return df.withColumns(
        {column: updated, "changed": ~updated.eqNullSafe(F.col(column))}
    )


def merge_count_lists(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Merge each group's count lists into one ``tally`` and its ``total``. An ID without a count defaults to 1."""
    tokens = df.select(*keys, F.explode(F.split(column, r"\|")).alias("piece"))
    pair = F.split("piece", "=", 2)
    weight = F.when(
        F.col("piece").contains("="), parse_count(F.get(pair, 1))
    ).otherwise(1)
    weighted_items = tokens.select(
        *keys, F.get(pair, 0).alias("item"), weight.alias("weight")
    )
    valid_items = filter_non_empty(weighted_items, "item").where(
        F.col("weight").isNotNull()
    )
    item_totals = valid_items.groupBy(*keys, "item").agg(
        F.sum("weight").alias("weight")
    )
    return item_totals.groupBy(*keys).agg(
        count_list("item", "weight").alias("tally"), F.sum("weight").alias("total")
    )


def report_fields(reports: DataFrame) -> DataFrame:
    """Deduplicate status reports, which may be delivered more than once, and parse their fields."""
    return unpack_fields(
        reports.select("report_id", "infos").distinct(), ["report_id"], "infos"
    )


def set_registered_camera_count(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Set each status report's ``cameraCount`` to the number of cameras registered for its monitor."""
    deduplicated = reports.select("report_id", "monitor_id", "infos").distinct()
    with_counts = deduplicated.join(registry_summary(registry), "monitor_id", "left")
    updated = update_packed_field(
        with_counts, "infos", "cameraCount", F.coalesce("camera_count", F.lit(0))
    )
    return updated.select("report_id", "infos", "changed")


def camera_tallies(reports: DataFrame) -> DataFrame:
    """Sum each monitor's trigger counts per camera across its deduplicated status reports."""
    deduplicated = (
        filter_non_empty(reports, "monitor_id")
        .select("report_id", "monitor_id", "camera_tally")
        .distinct()
    )
    return merge_count_lists(deduplicated, ["monitor_id"], "camera_tally")
