"""Scale the number of shuffle partitions with the row count, so per-task memory does not grow with the table.

Adaptive query execution only coalesces the session's shuffle partitions, and does so based on compressed size.
Passages need many times that much memory in a sort or a hash table.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.gantrywatch.taskRows"
DEFAULT_TASK_ROWS = 500_000


def repartition_by_size(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys``, choosing the number of partitions from the estimated ``row_count``.

    A subsequent window, aggregation or join on the same keys needs no further shuffle.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows in full task waves, or None if the session default suffices."""
    min_partitions = row_count / int(
        spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        parallelism * math.ceil(min_partitions / parallelism)
        if min_partitions > parallelism
        else None
    )
