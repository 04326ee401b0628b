"""Queries for proportional sampling of cars, stratified by hour."""

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.operators import sampling, tracks
from gantrywatch.queries import sql
from gantrywatch.sources.warehouse import Warehouse

SAMPLE_SIZE = 1000


def hourly_sample_quotas(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hour's distinct car count and its quota in a sample of ``SAMPLE_SIZE`` cars."""
    return sampling.sample_quotas(
        sampling.hourly_distinct_cars(Warehouse(spark, folder).passages()), SAMPLE_SIZE
    )


HOURLY_SAMPLE_QUOTAS_SQL = f"""{sql.WITH}, {sql.sampling_ctes("passages", str(SAMPLE_SIZE), "42")}
SELECT begins::DATE AS day, hour(begins)::INT AS hour, car_count, day_total, per_day, quota FROM quotas
"""


def seeded_sample_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return all passages of the cars in a seeded, reproducible stratified sample."""
    passages = Warehouse(spark, folder).passages()
    return sampling.sampled_details(
        passages, sampling.stratified_sample(passages, SAMPLE_SIZE)
    )


SEEDED_SAMPLE_DETAILS_SQL = f"""{sql.WITH}, {sql.sampling_ctes("passages", str(SAMPLE_SIZE), "42")}
SELECT car, times_drawn, first_drawn, date, monitor_id, camera_id, action_time, speed, road_id
FROM passages JOIN (SELECT car, count(*)::INT AS times_drawn, min(date_hour) AS first_drawn FROM draws
    GROUP BY car) USING (car)
WHERE t IS NOT NULL
"""


def sampled_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the track of each car in the seeded sample, with the date of its last passage."""
    return tracks.sampled_tracks(seeded_sample_details(spark, folder))


SAMPLED_TRACKS_SQL = f"""{sql.WITH}, {sql.sampling_ctes("passages", str(SAMPLE_SIZE), "42")}
SELECT last(date ORDER BY t, monitor_id, date NULLS FIRST) AS date, car,
    string_agg(monitor_id, ',' ORDER BY t, monitor_id) AS track
FROM sightings SEMI JOIN draws USING (car) GROUP BY car
"""
