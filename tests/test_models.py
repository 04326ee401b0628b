"""Tests that the models outperform naive baselines on held-out data without data leakage."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.models import faults, forecast, journeys, outages, rhythms, usage
from gantrywatch.queries import predictions, sql
from gantrywatch.sources.warehouse import Warehouse
from tests.comparison import fetch
from tests.rows import after, drive, frame, listed, passage, passages

DAY = 86_400
CUTOFF = "epoch(DATE '2024-03-15')"
TRAIN_TEST_SPLIT_CTE = f"{sql.WITH}, training AS (FROM moves WHERE t + gap < {CUTOFF}), held_out AS (FROM moves WHERE t >= {CUTOFF})"


def test_next_monitor_model_beats_most_frequent_successor_baseline(spark, medium_data):
    metrics_sql = f"""{TRAIN_TEST_SPLIT_CTE}, usual AS (SELECT from_monitor, mode(to_monitor) AS guess FROM training GROUP BY ALL)
        SELECT count(*), count(predicted_monitor), count(gap), count(*) FILTER (predicted_monitor = to_monitor),
            count(*) FILTER (guess = to_monitor)
        FROM (SELECT *, epoch(from_time) AS t FROM result) FULL JOIN held_out USING (car, t, from_monitor, to_monitor)
        LEFT JOIN usual USING (from_monitor)"""
    [(row_count, prediction_count, move_count, model_correct, baseline_correct)] = (
        fetch(
            medium_data,
            metrics_sql,
            result=predictions.next_monitor_model(spark, medium_data),
        )
    )
    assert row_count == prediction_count == move_count > 1000
    assert model_correct > 1.25 * baseline_correct


def test_travel_time_model_beats_global_median_baseline(spark, medium_data):
    metrics_sql = f"""{TRAIN_TEST_SPLIT_CTE}
        SELECT count(*), count(*) FILTER (predicted_seconds > 0 AND seconds = gap), avg(abs(predicted_seconds - gap)),
            avg(abs((SELECT median(gap) FROM training) - gap))
        FROM (SELECT *, epoch(from_time) AS t FROM result)
        FULL JOIN held_out USING (car, t, from_monitor, to_monitor)"""
    [(row_count, valid_count, model_error, baseline_error)] = fetch(
        medium_data,
        metrics_sql,
        result=predictions.travel_time_model(spark, medium_data),
    )
    assert row_count == valid_count > 1000
    assert model_error < 0.7 * baseline_error


def test_moves_are_predicted_from_earlier_days_only(spark):
    history = [
        row
        for day in range(3)
        for row in drive("A", "123", day * DAY) + drive("B", "425", day * DAY)
    ]
    new_trips = drive("A", "129", 3 * DAY, pace=900) + drive(
        "stranger", "4278", 3 * DAY, pace=900
    )
    train_df, test_df = journeys.split_train_test(
        journeys.build_move_features(passages(spark, history + new_trips)),
        after(3 * DAY).date(),
    )

    successors_df = journeys.predict_successors(
        journeys.fit_successors(train_df), test_df
    )
    expected = [
        ("A", "1", "2"),
        ("A", "2", "3"),
        ("stranger", "2", "5"),
        ("stranger", "4", "2"),
        ("stranger", "7", "7"),
    ]
    assert listed(successors_df, "car", "from_monitor", "predicted_monitor") == expected
    durations_df = journeys.predict_durations(journeys.fit_durations(train_df), test_df)
    assert listed(durations_df, "predicted_seconds") == [(60.0,)] * 5


def test_forecast_beats_constant_rate_baseline(spark, medium_data):
    metrics_sql = f"""{sql.WITH},
        flat AS (
            SELECT road_id, count(*) / 144 AS rate, unnest(range(24)) AS hour FROM passages
            WHERE road_id <> '' AND t BETWEEN {CUTOFF} - 6 * 86400 AND {CUTOFF} - 1 GROUP BY road_id),
        actual AS (SELECT road_id, floor((t - {CUTOFF}) / 3600) AS hour, count(*) AS n FROM passages GROUP BY ALL)
        SELECT count(*), count(rate) FILTER (actual_count = coalesce(n, 0) AND predicted_count >= 0),
            sum(abs(predicted_count - actual_count)), sum(abs(rate - actual_count))
        FROM result FULL JOIN flat USING (road_id, hour) LEFT JOIN actual USING (road_id, hour)"""
    [(row_count, valid_count, model_error, baseline_error)] = fetch(
        medium_data,
        metrics_sql,
        result=predictions.hourly_flow_forecast(spark, medium_data),
    )
    assert row_count == valid_count
    assert model_error < 0.6 * baseline_error


def test_forecast_does_not_train_on_target_day(spark):
    history = [passage(at=offset * DAY) for offset in range(-3, 0)]
    target_day = datetime.date(2024, 3, 11)
    no_traffic_df, high_traffic_df = (
        forecast.hourly_flow_forecast(
            passages(spark, history + [passage()] * count), target_day
        )
        for count in (0, 50)
    )
    assert listed(no_traffic_df, "hour", "predicted_count") == listed(
        high_traffic_df, "hour", "predicted_count"
    )
    assert listed(forecast.forecast_error(high_traffic_df), "passages") == [(50,)]


def test_clusters_are_compact_and_independent_of_partitioning(spark, medium_data):
    passages_df = Warehouse(spark, medium_data).passages()
    assignments = listed(predictions.monitor_profile_clusters(spark, medium_data))
    assert assignments == listed(
        rhythms.monitor_profile_clusters(passages_df.repartition(5))
    )

    hours_sql = f"""{sql.WITH} SELECT monitor_id, list(hour({sql.time("t")})) FROM passages
        WHERE monitor_id <> '' AND t IS NOT NULL GROUP BY ALL HAVING count(*) >= 100 ORDER BY 1"""
    monitor_hours = fetch(medium_data, hours_sql)
    assert [row[:2] for row in assignments] == [
        (monitor, len(hours)) for monitor, hours in monitor_hours
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in monitor_hours]
    )
    clusters = np.array([row[2] for row in assignments])
    assert set(clusters) == {0, 1, 2, 3}

    def compute_inertia(points: np.ndarray) -> float:
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert sum(
        compute_inertia(profiles[clusters == cluster]) for cluster in range(4)
    ) < 0.8 * compute_inertia(profiles)


def test_usage_classifier_is_accurate_and_ignores_held_out_labels(spark, medium_data):
    result_df = predictions.car_usage_classifier(spark, medium_data)
    metrics_sql = """SELECT count(predicted_usage) = (SELECT count(DISTINCT nullif(car, '')) FROM monitor_flow_action),
        count(*) FILTER (held_out), avg((predicted_usage = car_usage)::INT) FILTER (held_out) FROM result"""
    [(covers_all_cars, held_out_count, accuracy)] = fetch(
        medium_data, metrics_sql, result=result_df
    )
    assert covers_all_cars and held_out_count > 100 and accuracy > 0.9

    warehouse = Warehouse(spark, medium_data)
    corrupted_label = F.when(F.col("car").rlike("[012]$"), "tractor").otherwise(
        F.col("car_usage")
    )
    rerun_df = usage.classify_usage(
        warehouse.passages(),
        warehouse.table(schemas.CAR_LABELS).withColumn("car_usage", corrupted_label),
    )
    assert listed(rerun_df, "car", "predicted_usage") == listed(
        result_df, "car", "predicted_usage"
    )


def test_distinguishes_camera_faults_from_normal_traffic_variation(spark):
    # Expected passages per camera, as (typical day, Wednesday).
    rates = {
        ("steady", "1"): (80, 80),
        ("steady", "quiet lane"): (1, 0),
        ("steady", "dead"): (0, 0),
        ("fair", "1"): (60, 200),
        ("fair", "2"): (60, 200),
        ("lens", "1"): (80, 80),
        ("lens", "covered"): (80, 0),
        ("lens", "dirty"): (120, 12),
        ("power", "1"): (70, 0),
        ("power", "2"): (70, 0),
        ("echo", "1"): (80, 80),
        ("echo", "stuck"): (60, 400),
        ("rest of the city", "1"): (1500, 1500),
    }
    rng = np.random.default_rng(2)
    rows = [
        passage("A", monitor, day * DAY, camera_id=camera)
        for (monitor, camera), (typical_rate, wednesday_rate) in rates.items()
        for day in range(7)
        for _ in range(
            rng.binomial(2 * (wednesday_rate if day == 2 else typical_rate), 0.5)
        )
    ]
    scores_df = faults.camera_fault_scores(
        passages(spark, [*rows, passage(at=30 * DAY), passage(date=None)]),
        frame(spark, schemas.REGISTRY, rates),
    )
    assert scores_df.count() == len(rates)
    assert listed(
        scores_df.where(F.col("verdict") != "ok"), "monitor_id", "camera_id", "verdict"
    ) == [
        ("echo", "stuck", "high"),
        ("lens", "covered", "silent"),
        ("lens", "dirty", "low"),
        ("power", "1", "monitor_down"),
        ("power", "2", "monitor_down"),
        ("steady", "dead", "dead"),
    ]


def test_driving_features_count_all_days_in_long_history(spark):
    features_df = usage.driving_features(
        passages(spark, [passage(at=day * DAY) for day in range(200)])
    )
    assert listed(features_df, "days", "passages_per_day") == [(200, 1.0)]


def test_outage_estimates_beat_monitor_hourly_mean_baseline(spark, medium_data):
    metrics_sql = f"""{sql.WITH},
        counts AS (
            SELECT monitor_id, {sql.time("t")}::DATE AS day, hour({sql.time("t")}) AS hour, count(*) AS n FROM passages
            WHERE monitor_id <> '' AND day BETWEEN '2024-03-09' AND '2024-03-15' GROUP BY ALL),
        days AS (
            SELECT monitor_id, day, CASE WHEN (monitor_id, day) NOT IN (SELECT (monitor_id, day) FROM counts)
                THEN 'silent' WHEN monitor_id[-1:] = strftime(day, '%d')[2] THEN 'held_out' ELSE 'known' END AS kind
            FROM (SELECT DISTINCT monitor_id, DATE '2024-03-09' + unnest(range(7))::INT AS day FROM counts)),
        hours AS (
            SELECT monitor_id, day, hour, kind, coalesce(n, 0) AS actual_count,
                avg(coalesce(n, 0)) FILTER (kind = 'known') OVER (PARTITION BY monitor_id, hour) AS mean
            FROM (SELECT *, unnest(range(24)) AS hour FROM days) LEFT JOIN counts USING (monitor_id, day, hour)
            QUALIFY kind <> 'known' AND mean IS NOT NULL)
        SELECT count(*), count(*) FILTER (estimated_count >= 0 AND mean >= 0), sum(abs(mean - actual_count)) FILTER (
            kind = 'held_out'), sum(abs(estimated_count - actual_count)) FILTER (kind = 'held_out')
        FROM result FULL JOIN hours USING (monitor_id, day, hour, kind, actual_count)"""
    estimates_df = predictions.outage_flow_estimates(spark, medium_data)
    [(row_count, valid_count, baseline_error, model_error)] = fetch(
        medium_data, metrics_sql, result=estimates_df
    )
    assert row_count == valid_count > 1000
    assert model_error < 0.65 * baseline_error


def test_held_out_and_missing_days_get_same_neighbour_based_estimates(spark):
    trips = [
        (f"car {day} {n}", day * DAY)
        for day in range(3)
        for n in range(40 if day == 1 else 10)
    ]
    rows = [row for car, start in trips for row in drive(car, ["a", "2", "b"], start)]
    rows += [passage(None, "elsewhere", day * DAY) for day in range(3)] * 1000
    outage_rows = [row for row in rows if row[:2] != ("2024-03-12", "2")]
    days = datetime.date(2024, 3, 11), datetime.date(2024, 3, 13)
    held_out, silent = (
        listed(outages.outage_flow_estimates(passages(spark, data), *days))
        for data in (rows, outage_rows)
    )
    assert held_out[8][:5] == (
        "2",
        datetime.date(2024, 3, 12),
        8,
        "held_out",
        40,
    ) and silent[8][3:5] == ("silent", 0)
    assert np.allclose([row[5] for row in held_out], [row[5] for row in silent])
    assert len(silent) == 24 and 20 < silent[8][5] < 45 and silent[9][5] == 0
