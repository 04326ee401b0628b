"""Models that predict a car's next monitor and its travel time.

Both are tables of statistics at several context levels, computed in one aggregation over the training
moves. Prediction joins the levels and accounts for the sample size of each, so an unseen car or link
backs off to a more general level.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.times import hour_of, is_weekend, day_start_seconds
from gantrywatch.operators.moves import LINK_KEYS, extract_moves

ContextLevels = Sequence[Sequence[str]]

# Context columns for predicting the next monitor, most specific first.
SUCCESSOR_LEVELS = (
    ("car", "came_from", "from_monitor"),
    ("car", "from_monitor"),
    ("came_from", "from_monitor"),
    ("from_monitor",),
)

# Context columns for predicting the duration, most general first.
DURATION_LEVELS = (("from_monitor",), LINK_KEYS, (*LINK_KEYS, "weekend", "hour"))

# Number of observations at which a level gets half weight.
_SUCCESSOR_PRIOR_WEIGHT = 1
_DURATION_PRIOR_WEIGHT = 3

# Default duration when the training set is empty.
_FALLBACK_SECONDS = 300


def build_move_features(passages: DataFrame) -> DataFrame:
    """Return each move with the features known at its start: previous monitor, weekend flag and hour."""
    return extract_moves(passages).withColumns(
        {"weekend": is_weekend("from_second"), "hour": hour_of("from_second")}
    )


def split_train_test(
    moves: DataFrame, day: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split ``build_move_features`` output into train (ending before ``day``) and test (starting on or after it)."""
    start = F.col("from_second")
    cutoff = day_start_seconds(day)
    return moves.where(start + F.col("seconds") < cutoff), moves.where(start >= cutoff)


def fit_successors(training: DataFrame) -> DataFrame:
    """Compute the most frequent next monitor and its smoothed confidence for each context."""
    context_columns = _context_columns(SUCCESSOR_LEVELS)
    grouping_sets = [[*level, "to_monitor"] for level in SUCCESSOR_LEVELS]
    counts = training.groupingSets(
        grouping_sets, *context_columns, "to_monitor"
    ).count()
    most_frequent = F.min(F.struct(-F.col("count"), "to_monitor"))["to_monitor"]
    confidence = F.max("count") / (F.sum("count") + _SUCCESSOR_PRIOR_WEIGHT)
    stats = F.struct(confidence.alias("confidence"), most_frequent.alias("monitor"))
    return counts.groupBy(*context_columns).agg(stats.alias("learnt"))


def predict_successors(model: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``predicted_monitor`` from the most confident level, defaulting to ``from_monitor`` if it is unseen."""
    joined, level_stats = _join_model_levels(moves, model, SUCCESSOR_LEVELS)
    predicted = F.coalesce(F.greatest(*level_stats)["monitor"], "from_monitor")
    return joined.select(*_move_output_columns(), predicted.alias("predicted_monitor"))


def successor_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of predicted ``moves`` and the prediction accuracy."""
    is_correct = (F.col("predicted_monitor") == F.col("to_monitor")).cast("int")
    return predictions.agg(
        F.count("*").alias("moves"), F.avg(is_correct).alias("accuracy")
    )


def fit_durations(training: DataFrame) -> DataFrame:
    """Compute the median duration and move count for each context and for the whole network."""
    grouping_sets = [[], *map(list, DURATION_LEVELS)]
    stats = F.struct(
        F.percentile_approx("seconds", 0.5, 200).alias("median"),
        F.count("*").alias("moves"),
    )
    return training.groupingSets(grouping_sets, *_context_columns(DURATION_LEVELS)).agg(
        stats.alias("learnt")
    )


def predict_durations(model: DataFrame, moves: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` by smoothing each level's median with the previous level's estimate as the prior."""
    joined, level_stats = _join_model_levels(moves, model, DURATION_LEVELS)
    global_median = (
        model.where(F.col("from_monitor").isNull()).agg(F.max("learnt.median")).scalar()
    )
    estimate = F.coalesce(global_median, F.lit(_FALLBACK_SECONDS))
    for stats in level_stats:
        sample_size = F.coalesce(stats["moves"], F.lit(0))
        weighted_term = F.coalesce(stats["moves"] * stats["median"], F.lit(0))
        estimate = (estimate * _DURATION_PRIOR_WEIGHT + weighted_term) / (
            _DURATION_PRIOR_WEIGHT + sample_size
        )
    return joined.select(
        *_move_output_columns(), "seconds", estimate.alias("predicted_seconds")
    )


def duration_error(predictions: DataFrame) -> DataFrame:
    """Return the number of predicted ``moves`` and the mean absolute error in seconds."""
    error = F.abs(F.col("predicted_seconds") - F.col("seconds"))
    return predictions.agg(
        F.count("*").alias("moves"), F.avg(error).alias("mean_absolute_error")
    )


def _move_output_columns() -> list[Column | str]:
    return ["car", F.timestamp_seconds("from_second").alias("from_time"), *LINK_KEYS]


def _context_columns(levels: ContextLevels) -> list[str]:
    return list(dict.fromkeys(column for level in levels for column in level))


def _join_model_levels(
    moves: DataFrame, model: DataFrame, levels: ContextLevels
) -> tuple[DataFrame, list[Column]]:
    """Left join each level's statistics; a level's model rows are those whose other context columns are null."""
    for index, level in enumerate(levels):
        level_rows = model
        for unused_column in (
            column for column in _context_columns(levels) if column not in level
        ):
            level_rows = level_rows.where(F.col(unused_column).isNull())
        moves = moves.join(
            level_rows.select(*level, F.col("learnt").alias(f"level_{index}")),
            list(level),
            "left",
        )
    return moves, [F.col(f"level_{index}") for index in range(len(levels))]
