"""Rankings and exact percentiles that avoid sorting a large group in a single task."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.operators.sizing import repartition_by_size, estimate_num_partitions
from gantrywatch.scratch import materialize

SortOrder = Sequence[Column | str]

# Top-N results up to this size are computed in a single partition and may be broadcast.
MAX_SMALL_TOP_N = 10_000


def numbered(df: DataFrame, order: SortOrder, size: int = 0) -> DataFrame:
    """Add a global, 1-based row number as ``place``. ``order`` must be a total ordering.

    Rows are range-partitioned, numbered in parallel and offset by the row counts of the preceding partitions.
    ``size`` is an optional row count estimate used to choose the number of partitions.
    """
    num_partitions = estimate_num_partitions(df.sparkSession, size)
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    offsets = itertools.accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    partition_offset = F.lit(list(offsets)).cast("array<long>")[F.col("_range")]
    rank = partition_offset + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order)
    )
    return partitioned.select(*df.columns, rank.alias("place"))


def top_n_rows(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank as ``place``. ``order`` must be a total ordering."""
    if n <= MAX_SMALL_TOP_N:
        return (
            df.orderBy(*order)
            .limit(n)
            .withColumn("place", F.row_number().over(Window.orderBy(*order)))
        )
    return (
        numbered(df, order)
        .where(F.col("place") <= n)
        .withColumn("place", F.col("place").cast("int"))
    )


def broadcast_if_small_n(df: DataFrame, n: int) -> DataFrame:
    """Add a broadcast hint if ``n``, the maximum row count, is small; otherwise let Spark pick the join strategy."""
    return F.broadcast(df) if n <= MAX_SMALL_TOP_N else df


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked in ``place``. For small ``n``, Spark prunes before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def select_tiers_within_quota(
    tiers: DataFrame, quotas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Select the tiers that start within their group's ``quota``, with the count of preceding rows as ``ahead``.

    This is phase one of a top-N whose limit, ``quota``, varies by group and may be large. A ``tier`` is
    a prefix of the sort key, and ``tiers`` holds the row count of each in ``size``.
    """
    running_total = F.sum("size").over(Window.partitionBy(*keys).orderBy("tier"))
    tier_offsets = tiers.select(
        *keys, "tier", (running_total - F.col("size")).alias("ahead")
    )
    return tier_offsets.join(quotas.select(*keys, "quota"), list(keys)).where(
        F.col("ahead") < F.col("quota")
    )


def select_rows_within_quota(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Phase two: rank rows joined to ``select_tiers_within_quota`` in ``place`` and keep those within the quota."""
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*keys, "tier").orderBy(*order)
    )
    within_quota = df.withColumn("place", rank).where(F.col("place") <= F.col("quota"))
    return within_quota.withColumn("place", F.col("place").cast("int")).drop(
        "tier", "ahead", "quota"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
    size: int = 0,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` per group, one column per entry of ``percentiles``.

    Rows are pre-aggregated into a histogram, so a group's cost depends only on its number of distinct values.
    ``extra_aggs`` are additional aggregates over that histogram, whose counts are in ``frequency``.
    If the histogram is nearly as large as the input, pass the estimated input row count as ``size``.
    """
    percentile_aggs = (
        F.min(
            F.when(
                F.col("_reached") * 100 >= F.col("_total") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        _build_cumulative_histogram(df, keys, value_col, size)
        .groupBy(*keys)
        .agg(*extra_aggs, *percentile_aggs)
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's row count (``total``) and ``median``, averaging the two middle values for even counts."""
    lower, upper = (
        F.min(F.when(F.expr(f"2 * _reached {op} _total"), F.col(value_col)))
        for op in (">=", ">")
    )
    grouped = _build_cumulative_histogram(df, keys, value_col).groupBy(*keys)
    return grouped.agg(
        F.sum("frequency").alias("total"), ((lower + upper) / 2).alias("median")
    )


def _build_cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, size: int = 0
) -> DataFrame:
    def maybe_repartition(input_df: DataFrame, *columns: str) -> DataFrame:
        return repartition_by_size(input_df, size, *columns) if size else input_df

    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        maybe_repartition(df, *keys, value_col)
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    window_sums = {
        "_reached": F.sum("frequency").over(running_window),
        "_total": F.sum("frequency").over(full_window),
    }
    return maybe_repartition(histogram, *keys).withColumns(window_sums)
