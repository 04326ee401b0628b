"""Find cars that pass nearly the same monitors, using an exact set similarity join.

Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Two similar sets must share one of their few rarest monitors, so only those are used as
join keys. This avoids skew from the busy monitors that almost every car passes.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.operators.filters import filter_non_empty
from gantrywatch.scratch import materialize

# Number of 64-bit words in each set's fingerprint.
_FINGERPRINT_WORDS = 4


def similar_track_cars(
    passages: DataFrame, min_jaccard: float = 0.8, min_monitors: int = 10
) -> DataFrame:
    """Return all pairs of cars whose monitor sets have a Jaccard similarity of at least ``min_jaccard``.

    Cars seen at fewer than ``min_monitors`` distinct monitors are excluded.
    """
    threshold = Fraction(str(min_jaccard))
    cars = materialize(
        filter_non_empty(passages, "car", "monitor_id")
        .groupBy("car")
        .agg(F.sort_array(F.collect_set("monitor_id")).alias("monitors"))
        .where(F.size("monitors") >= min_monitors)
        .withColumn("set", F.sha2(F.to_json("monitors"), 256))
    )

    # Deduplicate identical sets so they are compared only once, then join back to the cars at the end.
    monitor_sets = cars.select("set", "monitors").distinct()
    intersection_size = F.size(F.array_intersect("monitors_a", "monitors_b"))
    similar_sets = (
        _find_candidate_pairs(_prefixes(monitor_sets, threshold), threshold)
        .join(monitor_sets.toDF("set_a", "monitors_a"), "set_a")
        .join(monitor_sets.toDF("set_b", "monitors_b"), "set_b")
        .withColumn("shared_monitors", intersection_size)
        .withColumn(
            "either",
            F.size("monitors_a") + F.size("monitors_b") - F.col("shared_monitors"),
        )
        .where(_meets_threshold(F.col("shared_monitors"), F.col("either"), threshold))
    )

    cars_by_set = cars.select("set", "car")
    car_pairs = similar_sets.join(cars_by_set.toDF("set_a", "first"), "set_a").join(
        cars_by_set.toDF("set_b", "second"), "set_b"
    )
    return car_pairs.where(
        (F.col("set_a") != F.col("set_b")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("car_a"),
        F.greatest("first", "second").alias("car_b"),
        "shared_monitors",
        (F.col("shared_monitors") / F.col("either")).alias("jaccard"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return (
        numerator.cast("long") * threshold.denominator
        >= denominator.cast("long") * threshold.numerator
    )


def _prefixes(monitor_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's rarest monitors, with the set's ``size``, its fingerprint and the suffix length ``left``.

    The suffix includes the current monitor. Each monitor flips one bit of the fingerprint, so the Hamming
    distance between two fingerprints is a lower bound on the size of the sets' symmetric difference.
    """
    set_monitors = monitor_sets.select("set", F.explode("monitors").alias("monitor_id"))
    bit_index = F.pmod(F.hash("monitor_id"), F.lit(64 * _FINGERPRINT_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    fingerprint_words = [
        F.bit_xor(F.when(F.floor(bit_index / 64) == word, bit_mask).otherwise(0)).alias(
            f"word{word}"
        )
        for word in range(_FINGERPRINT_WORDS)
    ]
    monitors_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "monitor_id"))
    )["monitor_id"]
    sorted_sets = (
        set_monitors.join(set_monitors.groupBy("monitor_id").count(), "monitor_id")
        .groupBy("set")
        .agg(
            monitors_by_frequency.alias("monitors"),
            F.count("*").alias("size"),
            *fingerprint_words,
        )
    )
    entries = sorted_sets.select(
        "*", F.posexplode("monitors").alias("position", "monitor_id")
    )
    entries = entries.withColumn("left", F.col("size") - F.col("position")).drop(
        "monitors", "position"
    )
    return entries.where(_meets_threshold(F.col("left"), F.col("size"), threshold))


def _find_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that share a prefix monitor, pruned by cheap upper bounds on their overlap."""
    prefixes_a, prefixes_b = (
        prefixes.toDF(*(f"{name}_{side}" for name in prefixes.columns)) for side in "ab"
    )
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"word{word}_a").bitwiseXOR(F.col(f"word{word}_b")))
        for word in range(_FINGERPRINT_WORDS)
    )
    max_overlap = F.least(
        "left_a", "left_b", F.floor((total_size - hamming_distance) / 2)
    )
    pairs = prefixes_a.join(prefixes_b, F.col("monitor_id_a") == F.col("monitor_id_b"))
    candidates = pairs.where(
        _meets_threshold(max_overlap, total_size - max_overlap, threshold)
        & (F.col("set_a") <= F.col("set_b"))
    )
    return candidates.select("set_a", "set_b").distinct()
