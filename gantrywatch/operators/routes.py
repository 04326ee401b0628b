"""Funnel analysis of traffic along a given route.

A *match* of a route's first k monitors is a run of k consecutive passages of one car at exactly these
monitors. Runs may overlap and have no time limit. Matching uses a lookahead window over each car's timeline,
so full tracks are never collected, and cars that never pass the first monitor do not need to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.measures import rounded_ratio
from gantrywatch.operators.timeline import (
    Timeline,
    build_cohort_timeline,
    lookahead_values,
)
from gantrywatch.scratch import materialize


def add_route_depth(timeline: Timeline, route: Sequence[str]) -> Timeline:
    """Add ``run``, the monitor sequence starting at each row, and ``depth``, the matched route prefix length."""
    if not route:
        raise ValueError("A route needs at least one monitor.")
    lookahead = len(route) - 1
    mismatch_steps = (
        F.when(~F.get("run", step).eqNullSafe(monitor), step)
        for step, monitor in enumerate(route)
    )
    depth = F.coalesce(*mismatch_steps, F.lit(len(route)))
    return (
        timeline.unfolded_for_runs(len(route))
        .look(
            lambda window: {"run": lookahead_values("monitor_id", window, lookahead)},
            ahead=lookahead,
        )
        .with_columns({"depth": depth})
    )


def count_prefixes(route_starts: DataFrame, route: Sequence[str]) -> DataFrame:
    """Return one row per route ``step`` with its ``prefix`` and match count, weighting rows by ``copies``."""
    step_structs = (
        F.struct(
            F.lit(step).alias("step"),
            F.lit(",".join(route[:step])).alias("prefix"),
            _count_reaching_step(step).alias("match_count"),
            (
                _count_reaching_step(step - 1) if step > 1 else F.lit(None).cast("long")
            ).alias("previous_count"),
        )
        for step in range(1, len(route) + 1)
    )
    return route_starts.agg(F.array(*step_structs).alias("steps")).select(
        F.inline("steps")
    )


def route_prefix_counts(passages: DataFrame, route: Sequence[str]) -> DataFrame:
    """Count the matches of each route prefix, alongside the count for the previous prefix."""
    return count_prefixes(_find_route_starts(passages, route), route)


def route_conversion(prefix_counts: DataFrame) -> DataFrame:
    """Compute each step's conversion ``rate`` from ``route_prefix_counts``; null at step 1 or after a zero count."""
    rate = rounded_ratio(F.col("match_count"), F.col("previous_count"))
    return prefix_counts.select("step", "prefix", "match_count", rate.alias("rate"))


def route_exits(passages: DataFrame, route: Sequence[str]) -> DataFrame:
    """Count exits from the route by step and next monitor. A null monitor means the track ended."""
    outcomes = materialize(
        _find_route_starts(passages, route)
        .select(
            "run",
            "depth",
            "copies",
            F.explode(F.sequence(F.lit(1), "depth")).alias("step"),
        )
        .where(F.col("step") < len(route))
        .groupBy(
            "step",
            F.get("run", "step").alias("next_monitor_id"),
            (F.col("depth") == F.col("step")).alias("left"),
        )
        .agg(F.sum("copies").alias("exits"))
    )
    # Any monitor can follow a step, so aggregate and broadcast the totals instead of summing each step in one task.
    step_totals = F.broadcast(
        outcomes.groupBy("step").agg(F.sum("exits").alias("matches"))
    )
    share = (F.col("exits") / F.col("matches")).alias("share")
    return (
        outcomes.where("left")
        .join(step_totals, "step")
        .select("step", "next_monitor_id", "exits", share)
    )


def _find_route_starts(passages: DataFrame, route: Sequence[str]) -> DataFrame:
    is_route_start = F.col("monitor_id").isin(list(route[:1]))
    return (
        add_route_depth(build_cohort_timeline(passages, is_route_start), route)
        .rows()
        .where(is_route_start)
    )


def _count_reaching_step(step: int) -> Column:
    return F.coalesce(F.sum(F.when(F.col("depth") >= step, F.col("copies"))), F.lit(0))
