"""Tests that table maintenance avoids unnecessary shuffles and sorts."""

from pyspark.sql import DataFrameWriter

from gantrywatch.operators import flow, joins
from gantrywatch.sources.compaction import compact_small_files
from gantrywatch.sources.partitioned import PartitionedTable
from tests.plans import single_partition_session, get_executed_plan, capture_plans
from tests.rows import drive, line, listed, passages


def test_overwrite_repartitions_only_fragmented_days(spark, tmp_path):
    session = single_partition_session(spark)
    session.conf.set("spark.gantrywatch.fileRows", "100")
    table = PartitionedTable(session, str(tmp_path), "id bigint, day string", "day")
    table.overwrite(
        session.range(900, numPartitions=3).selectExpr(
            "id", "if(id % 10 = 0, 'sun', 'mon') AS day"
        )
    )
    assert [len(table.read([day]).inputFiles()) for day in ("sun", "mon")] == [1, 3]
    assert listed(table.read(), "id") == [(i,) for i in range(900)]


def test_aggregate_for_keys_prefilters_rows_when_keys_exceed_broadcast_limit(spark):
    session = single_partition_session(spark)
    input_counts = []
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "10000")

    def aggregate(df):
        input_counts.append(df.count())
        return df.groupBy("id").count()

    result_df = joins.aggregate_for_keys(
        session.range(50_000), session.range(1000), aggregate
    )
    assert (
        listed(result_df) == [(key, 1) for key in range(1000)]
        and input_counts[0] < 1500
    )


def test_count_sightings_per_car_uses_one_shuffle(spark):
    counts_df = flow.count_sightings_per_car(
        flow.to_sightings(passages(spark, drive("A", "11") * 2), late=False)
    )
    assert get_executed_plan(counts_df).count("Exchange") == 1
    assert listed(counts_df, "car", "sightings") == [("A", 2)]


def test_compaction_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    table = PartitionedTable(session, str(tmp_path), "id bigint, day string", "day")
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(session.conf.get(conf_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    for i in range(2):
        table.append(session.range(i, i + 1).selectExpr("id", "'mon' AS day"))
    assert compact_small_files(table)[0].files_after == 1 and listed(
        table.read(), "id"
    ) == [(0,), (1,)]
    assert (
        len(writer_limits) == 3
        and min(writer_limits) > 1
        and session.conf.get(conf_key, None) is None
    )


def test_compaction_bin_packs_files_to_target_size_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.gantrywatch.fileRows", "100")
    table = PartitionedTable(
        session, str(tmp_path), "id bigint, text string, day int", "day"
    )
    df = session.range(12_000, numPartitions=12).selectExpr(
        "id", "sha1(string(id)) AS text", "int(id % 2) AS day"
    )
    table.overwrite(df)
    original_conf, report = session.conf.getAll, []

    def compact():
        report.extend(compact_small_files(table, file_bytes=110_000))
        return table.read()

    compacted_df, plans = capture_plans(session, compact)
    assert [(stats.files_before, stats.files_after) for stats in report] == [
        (12, 3),
        (12, 3),
    ]
    assert compacted_df.where("_metadata.file_size > 110000").isEmpty() and listed(
        compacted_df
    ) == listed(df)
    assert "Exchange" not in plans and session.conf.getAll == original_conf
