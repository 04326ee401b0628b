"""Helpers for inspecting a job's physical plans, including those of materialized intermediate results."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from gantrywatch.operators.timeline import SKEW_THRESHOLD_SETTING


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_plans(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Run a job and return its result with the physical plans of its checkpoints, Parquet writes and result."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_executed_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_capture(dataframe_cls.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        result_df = job()
    return result_df, "\n".join([*plans, get_executed_plan(result_df)])


def single_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session that defaults to one shuffle partition but targets only 100 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.gantrywatch.taskRows", "100")
    session.conf.set(SKEW_THRESHOLD_SETTING, "100")
    return session


def min_shuffle_partitions(plans: str, *keys: str) -> int:
    """Return the minimum partition count among shuffles on exactly these keys, or 1 if there are none."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return min(
        map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plans)),
        default=1,
    )
