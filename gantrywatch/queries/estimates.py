"""Low-cost approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import sketches
from gantrywatch.scratch import new_scratch_path
from gantrywatch.sources.partitioned import PartitionedTable
from gantrywatch.sources.warehouse import Warehouse


def approx_distinct_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct cars per monitor and day."""
    return sketches.approx_distinct_cars(Warehouse(spark, folder).passages())


def approx_range_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per road and day, then use them to estimate each road's distinct cars over three days."""
    table = PartitionedTable(
        spark,
        new_scratch_path(spark, "road-sketches"),
        "road_id string, sketch binary, day date",
        "day",
    )
    table.overwrite(
        sketches.daily_road_sketches(Warehouse(spark, folder).passages()), costly=True
    )
    return sketches.approx_range_cars(table.read())


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate speed quantiles per road and hour of day."""
    return sketches.approx_speed_quantiles(Warehouse(spark, folder).passages())


def approx_heavy_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each road's heavy hitters: the cars that account for a significant share of its traffic."""
    return sketches.approx_heavy_cars(Warehouse(spark, folder).passages())


def approx_area_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of cars common to each pair of areas per day."""
    return sketches.approx_area_overlap(Warehouse(spark, folder).passages())
