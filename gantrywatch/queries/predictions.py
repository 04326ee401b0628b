"""Queries that train models on warehouse data. Those with a holdout set also store and log evaluation metrics."""

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.models import faults, forecast, journeys, outages, rhythms, usage
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.plans.evaluation import store_and_score
from gantrywatch.queries import REPORT_DAYS
from gantrywatch.schemas import CAR_LABELS
from gantrywatch.scratch import materialize, new_scratch_path
from gantrywatch.sources.warehouse import Warehouse

HELD_OUT_DAY = datetime.date.fromisoformat(REPORT_DAYS[1])


def next_monitor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual next monitor for each move on or after the held-out day."""
    train_df, test_df = _split_journeys(spark, folder)
    model = broadcast_if_small(journeys.fit_successors(train_df))
    return _evaluate_predictions(
        "next-monitor",
        journeys.predict_successors(model, test_df),
        journeys.successor_accuracy,
    )


def travel_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual duration of each move on or after the held-out day."""
    train_df, test_df = _split_journeys(spark, folder)
    model = broadcast_if_small(journeys.fit_durations(train_df))
    return _evaluate_predictions(
        "travel-time",
        journeys.predict_durations(model, test_df),
        journeys.duration_error,
    )


def hourly_flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each road's predicted and actual hourly traffic on the held-out day."""
    predictions = forecast.hourly_flow_forecast(
        Warehouse(spark, folder).passages(), HELD_OUT_DAY
    )
    return _evaluate_predictions("hourly-flow", predictions, forecast.forecast_error)


def outage_flow_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each monitor's hourly traffic on outage days, and on held-out days for evaluation."""
    date_range = map(datetime.date.fromisoformat, REPORT_DAYS)
    estimates = outages.outage_flow_estimates(
        Warehouse(spark, folder).passages(), *date_range
    )
    return _evaluate_predictions("outage-flow", estimates, outages.estimate_error)


def car_usage_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each car's predicted usage class, along with its label if it has one."""
    warehouse = Warehouse(spark, folder)
    predictions = usage.classify_usage(
        warehouse.passages(), warehouse.table(CAR_LABELS)
    )
    return _evaluate_predictions("car-usage", predictions, usage.accuracy_by_label)


def monitor_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster monitors into four groups by their daily traffic profile."""
    return rhythms.monitor_profile_clusters(Warehouse(spark, folder).passages())


def camera_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fault score and likely fault type for each registered camera."""
    warehouse = Warehouse(spark, folder)
    return faults.camera_fault_scores(warehouse.passages(), warehouse.registry())


def _split_journeys(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return journeys.split_train_test(
        materialize(journeys.build_move_features(Warehouse(spark, folder).passages())),
        HELD_OUT_DAY,
    )


def _evaluate_predictions(
    model_name: str, predictions: DataFrame, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return store_and_score(
        predictions, metric_fn, new_scratch_path(predictions.sparkSession, model_name)
    )
