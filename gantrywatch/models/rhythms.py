"""Clustering of monitors by their hourly traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.times import hour_of
from gantrywatch.operators.filters import filter_valid_time
from gantrywatch.scratch import materialize

_PROFILES_PER_PARTITION = 100_000

# k-means can leave a cluster empty, in which case it is retried with a different seed.
_KMEANS_RUNS = 3


def monitor_profiles(passages: DataFrame, min_passages: int = 100) -> DataFrame:
    """Compute ``profile``, the share of passages in each of the 24 hours, for monitors with at least ``min_passages``."""
    hourly_counts = (
        filter_valid_time(passages, "monitor_id")
        .groupBy("monitor_id", hour_of("second").alias("hour"))
        .count()
    )
    monitors = hourly_counts.groupBy("monitor_id").agg(
        F.sum("count").alias("car_count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("hours"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("hours", hour), F.lit(0))
        / F.col("car_count"),
    )
    eligible_monitors = monitors.where(F.col("car_count") >= min_passages)
    return eligible_monitors.select(
        "monitor_id", "car_count", array_to_vector(profile).alias("profile")
    )


def monitor_profile_clusters(
    passages: DataFrame, num_clusters: int = 4, min_passages: int = 100, seed: int = 42
) -> DataFrame:
    """Assign each of the ``monitor_profiles`` to a ``cluster`` using k-means."""
    profiles = materialize(monitor_profiles(passages, min_passages))
    num_monitors = profiles.count()
    if num_monitors == 0:
        return profiles.select("monitor_id", "car_count", F.lit(0).alias("cluster"))

    # Initial centroids are sampled by row position, so partitioning and row order must be deterministic.
    num_partitions = 2 + num_monitors // _PROFILES_PER_PARTITION
    sorted_profiles = materialize(
        profiles.repartition(num_partitions, "monitor_id").sortWithinPartitions(
            "monitor_id"
        )
    )
    for attempt in range(_KMEANS_RUNS):
        model = KMeans(
            featuresCol="profile",
            predictionCol="cluster",
            k=num_clusters,
            seed=seed + attempt,
        ).fit(sorted_profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            num_clusters, num_monitors
        ):
            break
    return model.transform(profiles).drop("profile")
