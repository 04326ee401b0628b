"""Tests that streaming results are unaffected by message order, batch boundaries and crashes."""

import logging
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.queries import MAIN_ROUTE, live, sql
from gantrywatch.session import temporary_settings
from gantrywatch.sources.warehouse import Warehouse, to_storage_format
from gantrywatch.streaming import alerts, boards, incidents, ingest, journeys, speed
from gantrywatch.streaming.feed import parse_kafka_records, open_feed
from gantrywatch.streaming.job import LiveJob
from tests.comparison import assert_matches_sql, fetch
from tests.rows import (
    after,
    arrow_table,
    frame,
    sort_rows,
    line,
    listed,
    passage,
    passages,
)

# (job class, input tables other than the feed, SQL for the expected result)
JOBS = [
    (speed.LiveRoad, [schemas.WATCHLIST], live.LIVE_ROAD_JOB_SQL),
    (speed.EventTimeSpeed, [], live.STREAM_EVENT_TIME_SPEED_SQL),
    (ingest.PassageIngest, [], live.STREAM_PASSAGE_INGEST_SQL),
    (ingest.CarLastSeen, [], live.STREAM_CAR_LAST_SEEN_SQL),
    (ingest.PresenceIndex, [], live.STREAM_PRESENCE_INDEX_SQL),
    (
        alerts.EditedWatchlistAlerts,
        [schemas.WATCHLIST, schemas.WATCHLIST_EDITS],
        live.STREAM_WATCHLIST_EDITS_SQL,
    ),
    (boards.SilentCameras, [schemas.REGISTRY], live.STREAM_MONITOR_STATE_SQL),
    (boards.AreaTopRoads, [schemas.AREAS], live.STREAM_AREA_TOP_ROADS_SQL),
    (incidents.Incidents, [schemas.PASSAGES], live.LIVE_INCIDENT_JOB_SQL),
    (journeys.Trips, [], live.STREAM_TRIPS_SQL),
    (journeys.AreaOverlap, [], live.STREAM_AREA_OVERLAP_SQL),
]


class Feed:
    """A file-based streaming source that tests write message batches to."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self.folder, self.sent = folder, 0
        self.stream = open_feed(spark, str(folder))

    def send_table(self, messages) -> None:
        staging_path = self.folder / "_writing"
        pq.write_table(messages, staging_path)
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(messages)

    def send(self, *messages: tuple[int, str | None]) -> None:
        rows = [
            (self.sent + index, after(seconds), text)
            for index, (seconds, text) in enumerate(messages)
        ]
        self.send_table(arrow_table(schemas.SCHEMAS[schemas.FEED], rows))


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "feed")


def make_on_time_message(car: str, monitor_id: str, seconds: int) -> tuple[int, str]:
    return seconds, line(passage(car, monitor_id, seconds))


def run_with_a_crash(job: LiveJob, feed: Feed, city: str):
    """Send the city's unsorted feed in three batches, deleting the second batch's commit to force a replay."""
    messages = pq.read_table(f"{city}/{schemas.FEED}.parquet")
    batch_size = len(messages) // 3 + 1
    for batch_id in range(3):
        feed.send_table(messages.slice(batch_id * batch_size, batch_size))
        result_df = job.catch_up(feed.stream)
        if batch_id == 1:
            for commit_file in Path(job.folder).glob("checkpoints/*/commits/*1*"):
                commit_file.unlink()
    return result_df


@pytest.fixture
def few_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.usefixtures("few_partitions")
class TestBatchesAndCrashes:
    @pytest.mark.parametrize(
        ("kind", "tables", "statement"), JOBS, ids=[job[0].__name__ for job in JOBS]
    )
    def test_result_matches_sql(
        self, spark, city, feed, tmp_path, kind, tables, statement
    ):
        table_loaders = (partial(Warehouse(spark, city).table, name) for name in tables)
        job = kind(spark, str(tmp_path / "job"), *table_loaders, fold_every=2)
        assert_matches_sql(run_with_a_crash(job, feed, city), statement, city)
        if kind is speed.LiveRoad:
            alerts_sql = f"{sql.WITH} SELECT message_id FROM messages SEMI JOIN control_car USING (car) WHERE car <> ''"
            assert_matches_sql(job.alerts().select("message_id"), alerts_sql, city)

    def test_route_counts(self, spark, city, feed, tmp_path):
        job = journeys.RouteCounts(
            spark, str(tmp_path / "job"), MAIN_ROUTE, fold_every=2
        )
        assert_matches_sql(
            run_with_a_crash(job, feed, city), live.STREAM_ROUTE_COUNTS_SQL, city
        )

    def test_deduplicates_on_time_messages_and_quarantines_the_rest(
        self, spark, city, feed, tmp_path
    ):
        job = ingest.Deduplicate(spark, str(tmp_path / "job"), fold_every=2)
        result_df = run_with_a_crash(job, feed, city)
        dedup_sql = f"{sql.WITH} SELECT DISTINCT line, monitor_id, car, {sql.time('t')} AS passed_at FROM timely"
        assert_matches_sql(result_df.drop("message_id"), dedup_sql, city)
        assert not fetch(
            city,
            f"{sql.WITH} FROM result ANTI JOIN timely USING (message_id, line)",
            result=result_df,
        )
        rejected_sql = f"{sql.WITH} SELECT message_id, line FROM road_realtime_log ANTI JOIN timely USING (message_id)"
        assert_matches_sql(
            job.quarantined().select("message_id", "line"), rejected_sql, city
        )


def test_watchlist_is_reloaded_while_job_runs(spark, feed, tmp_path, caplog):
    watchlist = tmp_path / "watchlist.txt"
    job = alerts.WatchlistAlerts(
        spark,
        str(tmp_path / "job"),
        partial(alerts.read_watchlist, spark, str(watchlist)),
    )
    query = job.start(feed.stream, "100 milliseconds")
    try:
        for plates in (None, "A\r\nA\r\n\r\n", "B\n"):
            if plates:
                watchlist.write_text(plates, newline="")
            with caplog.at_level(logging.WARNING):
                feed.send(
                    make_on_time_message("A", "1", 0),
                    make_on_time_message("B", "1", 0),
                    make_on_time_message("", "1", 0),
                )
                query.processAllAvailable()
    finally:
        query.stop()
    assert listed(job.result(), "message_id", "car") == [(3, "A"), (7, "B")]
    assert caplog.text.count("cannot be read") == 1


def test_far_future_event_time_does_not_drop_other_messages(spark, feed, tmp_path):
    job = speed.EventTimeSpeed(spark, str(tmp_path / "job"))
    feed.send(
        make_on_time_message("A", "1", 0),
        (1, line(passage(at=10**8))),
        (2, None),
        (3, line(passage(speed="?"))),
    )
    job.catch_up(feed.stream)
    feed.send((121, line(passage("B", "1", 1, speed="-55"))))
    assert (
        listed(job.catch_up(feed.stream), "car_count", "speed_sum", "avg_speed")
        == [(2, -5, -2)] * 6
    )
    assert listed(job.quarantined(), "message_id", "reject_reason") == [
        (1, "untimely"),
        (2, "fields"),
        (3, "speed"),
    ]


def test_on_time_message_is_kept_regardless_of_delivery_delay(spark, feed, tmp_path):
    job = ingest.Deduplicate(spark, str(tmp_path / "job"))
    for event_times in ([500_000], [0, 500_000]):
        feed.send(*(make_on_time_message("A", "1", seconds) for seconds in event_times))
        job.catch_up(feed.stream)
    assert listed(job.result(), "passed_at", "message_id") == [
        (after(0), 1),
        (after(500_000), 0),
    ]


def test_trip_closes_after_30_minutes_of_inactivity(spark, feed, tmp_path):
    job = journeys.Trips(spark, str(tmp_path / "job"))
    feed.send(
        make_on_time_message("A", "1", 0),
        make_on_time_message("A", "2", 1800),
        make_on_time_message("B", "1", 9000),
    )
    assert listed(job.catch_up(feed.stream), "car", "passage_count") == [
        ("A", 2),
        ("B", 1),
    ]
    assert listed(job.closed()) == [("A", after(0), after(1800), "1", "2", 2)]


def test_late_passages_complete_and_invalidate_route_matches_across_hours(
    spark, feed, tmp_path
):
    job = journeys.RouteCounts(spark, str(tmp_path / "job"), ["1", "2", "3"])
    feed.send(
        *(
            make_on_time_message("A", monitor, 4000 * step)
            for step, monitor in enumerate("123")
        ),
        make_on_time_message("B", "3", 90_000),
    )
    assert listed(job.catch_up(feed.stream), "step", "match_count") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    feed.send(
        make_on_time_message("A", "9", 7999),
        make_on_time_message("B", "1", 0),
        make_on_time_message("B", "2", 1),
        make_on_time_message("C", "1", 0),
    )
    assert listed(job.catch_up(feed.stream), "step", "match_count") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_alerts_use_latest_watchlist_edit_as_of_arrival_time(spark, feed, tmp_path):
    edits = [
        (1, "A", False, after(10)),
        (3, "B", True, after(10)),
        (2, "B", False, after(10)),
    ]
    edits.append((0, "B", False, after(20)))
    loaders = partial(frame, spark, schemas.WATCHLIST, [("A",)]), partial(
        frame, spark, schemas.WATCHLIST_EDITS, edits
    )
    feed.send(
        *(
            make_on_time_message(car, "1", seconds)
            for car in "AB"
            for seconds in (9, 10, 20)
        )
    )
    alerts_df = alerts.EditedWatchlistAlerts(
        spark, str(tmp_path / "job"), *loaders
    ).catch_up(feed.stream)
    assert listed(alerts_df) == [(0, "A", "1", None), (4, "B", "1", 3)]


def test_reads_feed_from_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "station").write_text(
        f"{line(passage())}\n{line(passage())}\n\n"
    )
    result_df = ingest.PassageIngest(spark, str(tmp_path / "job")).catch_up(
        open_feed(spark, f"lines:{tmp_path}/in")
    )
    assert listed(result_df, "car", "reject_reason") == [
        (None, "fields"),
        ("A", None),
        ("A", None),
    ]
    assert result_df.select("message_id").distinct().count() == 3


def test_message_ids_are_stable_across_runs_outputs_and_file_splits(spark, tmp_path):
    (tmp_path / "in").mkdir()
    tied_lines = [
        line(passage(f"car {index % 100}", str(index))) if index % 7 else "cut"
        for index in range(300)
    ]
    for name, lines in (
        ("station", tied_lines),
        ("other", [line(passage("alone"))] * 2),
    ):
        (tmp_path / "in" / name).write_text("\n".join(lines))

    runs = []
    for split_bytes in (700, 10**6):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        job = ingest.CarLastSeen(session, str(tmp_path / f"job {split_bytes}"))
        last_seen_df = job.catch_up(open_feed(session, f"lines:{tmp_path}/in"))
        runs.append(
            (
                listed(last_seen_df, "car", "monitor_id", "message_id"),
                listed(job.quarantined(), "message_id"),
            )
        )
    assert runs[0] == runs[1]

    (_, *car_rows), quarantined_rows = runs[0]
    first_id = quarantined_rows[0][0]
    assert quarantined_rows == [(first_id + index,) for index in range(0, 300, 7)]
    last_index_by_car = {
        f"car {index % 100}": index for index in range(300) if index % 7
    }
    assert car_rows == sorted(
        (car, str(index), first_id + index) for car, index in last_index_by_car.items()
    )
    assert listed(job.look_up(["alone", "unknown"]), "car", "sightings") == [
        ("alone", 2)
    ]


def test_warehouse_ingest_writes_exactly_once_and_compacts_files(spark, feed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "fed")
    rows = [passage(None), passage(date=None)]
    warehouse.passage_table().overwrite(to_storage_format(passages(spark, rows)))
    job = ingest.WarehouseIngest(spark, str(tmp_path / "job"), warehouse, fold_every=2)
    for batch_id in range(4):
        rows += (
            batch_rows := [passage(" A", speed=""), passage(f"car {batch_id}", date="")]
        )
        feed.send(*((10**6, line(row)) for row in batch_rows), (0, None), (0, "cut"))
        job.run(feed.stream, interval=None)
        assert listed(warehouse.passages()) == sort_rows(rows)
        for commit_file in (
            Path(job.folder).glob(f"checkpoints/*/commits/*{batch_id}*")
            if batch_id == 1
            else ()
        ):
            commit_file.unlink()
    assert len(warehouse.passage_table().read().inputFiles()) == 2
    assert job.quarantined().count() == 8 and len(job.quarantined().inputFiles()) == 1

    new_job = ingest.WarehouseIngest(spark, str(tmp_path / "another job"), warehouse)
    assert new_job.catch_up(feed.stream).count() == len(rows) + 8


def test_readers_see_complete_batches_during_ingest_and_compaction(
    spark, feed, tmp_path
):
    catalog_warehouse, path_warehouse = (
        Warehouse(spark, str(tmp_path / "warehouse"), name) for name in ("busy", None)
    )
    catalog_warehouse.passage_table().overwrite(
        to_storage_format(passages(spark, [passage("0"), passage("0", date="")]))
    )
    catalog_warehouse.enter_in_catalog()
    for car in "12345678":
        feed.send(make_on_time_message(car, "1", 0), (0, line(passage(car, date=""))))
    job = ingest.WarehouseIngest(
        spark, str(tmp_path / "job"), catalog_warehouse, fold_every=2
    )
    query, snapshots = (
        job.start(
            open_feed(spark, str(feed.folder), maxFilesPerTrigger="1"), interval=None
        ),
        [],
    )
    try:
        while query.isActive:
            snapshots += (
                Counter(listed(reader.passages(), "car"))
                for reader in (catalog_warehouse, path_warehouse)
            )
    finally:
        query.stop()
    assert query.exception() is None and catalog_warehouse.passages().count() == 18
    assert all(set(counts.values()) == {2} for counts in snapshots) and all(
        a <= b for a, b in pairwise(snapshots)
    )


def test_incident_is_reported_while_open_and_updated_by_late_messages(
    spark, feed, tmp_path
):
    def make_reading(seconds: int, kmh: int, monitor_id: str = "1") -> tuple[int, str]:
        return seconds, line(passage("A", monitor_id, seconds, speed=str(kmh)))

    baseline = [
        passage("A", "1", 3600 * hour, speed=kmh)
        for hour in range(5)
        for kmh in ("60", "100", "-1", "-1")
    ]
    job = incidents.Incidents(
        spark, str(tmp_path / "job"), partial(passages, spark, baseline)
    )
    feed.send(
        make_reading(0, 30),
        make_reading(10, 29),
        make_reading(10, 29),
        make_reading(20, -1),
        make_reading(3000, 10),
        make_reading(9, 0, "2"),
    )
    assert listed(job.catch_up(feed.stream)) == []

    job = incidents.Incidents(spark, job.folder, partial(passages, spark, []))
    feed.send(make_reading(4000, 50, "2"), make_reading(11_000, 0))
    common_fields = "1", after(10), after(11_000)
    assert (
        listed(job.catch_up(feed.stream))
        == listed(job.open_incidents())
        == [(*common_fields, None, 3, 13)]
    )

    feed.send(make_reading(15_000, 90), make_reading(15_000, 1))
    assert listed(job.catch_up(feed.stream)) == [(*common_fields, after(15_000), 4, 10)]
    assert listed(job.open_incidents()) == []

    feed.send(make_reading(2000, 80), make_reading(8000, 1))
    assert listed(job.catch_up(feed.stream)) == [
        ("1", after(3000), after(11_000), after(15_000), 4, 3)
    ]
    assert listed(job.quarantined(), "reject_reason") == [("speed",)]


def test_kafka_records_get_distinct_ids(spark):
    positions = [
        (topic, partition, offset)
        for topic in "ab"
        for partition in (0, 4095)
        for offset in (0, 2**44 - 1)
    ]
    records_df = frame(spark, "topic string, partition int, offset bigint", positions)
    messages_df = parse_kafka_records(
        records_df.withColumns(
            {"timestamp": F.current_timestamp(), "value": F.lit("京A".encode())}
        ),
        ["a", "b"],
    )
    ids = {row.message_id for row in messages_df.collect() if row.line == "京A"}
    assert len(ids) == len(positions) and min(ids) == 0
