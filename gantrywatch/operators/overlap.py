"""Find cars that were seen in both of two locations."""

import functools
import operator
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.operators.filters import filter_non_empty

# Default locations compared by the overlap job.
AREA_PAIR = ("01", "02")
MONITOR_SETS = (("0000", "0001", "0002", "0003"), ("0004", "0005", "0006", "0007"))

LocationPredicates = tuple[Column, Column]


def area_predicates(first: str, second: str) -> LocationPredicates:
    """Build the ``find_cars_in_both`` predicates for two areas."""
    return F.col("area_id") == first, F.col("area_id") == second


def monitor_set_predicates(
    first: Collection[str], second: Collection[str]
) -> LocationPredicates:
    """Build the ``find_cars_in_both`` predicates for two sets of monitors."""
    return F.col("monitor_id").isin(list(first)), F.col("monitor_id").isin(list(second))


def find_cars_in_both(
    passages: DataFrame, comparisons: Mapping[str, LocationPredicates]
) -> DataFrame:
    """Return one row per comparison ``kind`` and ``car`` seen in both of that comparison's locations.

    All comparisons share one scan and one shuffle, which carries one flag per location for each car.
    """
    in_any_location = functools.reduce(
        operator.or_,
        (predicate for predicates in comparisons.values() for predicate in predicates),
    )
    matched_kinds = (
        F.when(F.bool_or(first) & F.bool_or(second), kind)
        for kind, (first, second) in comparisons.items()
    )
    cars = (
        filter_non_empty(passages, "car")
        .where(in_any_location)
        .groupBy("car")
        .agg(F.array(*matched_kinds).alias("kinds"))
    )
    return cars.select(F.explode("kinds").alias("kind"), "car").where(
        F.col("kind").isNotNull()
    )


def area_overlap(
    passages: DataFrame, first: str = AREA_PAIR[0], second: str = AREA_PAIR[1]
) -> DataFrame:
    """Return the cars seen in both areas."""
    return find_cars_in_both(passages, {"area": area_predicates(first, second)}).select(
        "car"
    )


def monitor_set_overlap(
    passages: DataFrame,
    first: Collection[str] = MONITOR_SETS[0],
    second: Collection[str] = MONITOR_SETS[1],
) -> DataFrame:
    """Return the cars seen by at least one monitor in each of the two sets."""
    return find_cars_in_both(
        passages, {"monitors": monitor_set_predicates(first, second)}
    ).select("car")


def area_overlap_matrix(passages: DataFrame) -> DataFrame:
    """Return distinct car counts, shared car count and Jaccard index for each pair of areas with a car in common.

    Cars are first grouped by their set of visited areas, so pairs are generated once per distinct set
    rather than once per car. Pairing an area with itself gives its total car count.
    """
    areas_per_car = (
        filter_non_empty(passages, "area_id", "car")
        .groupBy("car")
        .agg(F.sort_array(F.collect_set("area_id")).alias("areas"))
    )
    exploded = (
        areas_per_car.groupBy("areas")
        .count()
        .select("*", F.posexplode("areas").alias("n", "area_a"))
    )
    area_b = F.explode(F.slice("areas", F.col("n") + 1, F.array_size("areas"))).alias(
        "area_b"
    )
    pairs = exploded.select("area_a", area_b, "count")
    shared_counts = pairs.groupBy("area_a", "area_b").agg(
        F.sum("count").alias("shared_cars")
    )

    area_total = F.max(F.when(F.col("area_a") == F.col("area_b"), F.col("shared_cars")))
    totals = (
        area_total.over(Window.partitionBy(f"area_{side}")).alias(f"cars_{side}")
        for side in "ab"
    )
    union_size = F.col("cars_a") + F.col("cars_b") - F.col("shared_cars")
    return (
        shared_counts.select("area_a", "area_b", *totals, "shared_cars")
        .where(F.col("area_a") != F.col("area_b"))
        .withColumn("jaccard", F.col("shared_cars") / union_size)
    )
