"""Batch processing of all tasks of one type in a single run.

Many tasks cover the same dates, so passages are pre-aggregated once by date and then rolled up per
distinct date range. Tasks are joined last, so the passage row count does not grow with the number of tasks.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from gantrywatch.functions.columns import as_column, with_columns_no_pushdown
from gantrywatch.operators.filters import filter_date_range
from gantrywatch.operators.health import filter_registered_monitors
from gantrywatch.operators.joins import BloomKeyFilter, broadcast_if_small
from gantrywatch.operators.ranking import (
    select_rows_within_quota,
    select_tiers_within_quota,
)
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.operators.tasks import parse_task_requests
from gantrywatch.operators.timeline import (
    Timeline,
    build_car_timeline,
    lookahead_values,
)
from gantrywatch.schemas import PASSAGE_FIELDS
from gantrywatch.scratch import materialize

DATE_RANGE_COLUMNS = ["start_date", "end_date"]

_DATE_STRING_LENGTH = len("yyyy-MM-dd")

# Limit on the number of separate date ranges in a scan filter. Any further ranges are merged into one.
_MAX_DATE_RANGES = 32

# Logarithm base for bucketing routes by length. Routes in the same bucket are matched together.
_ROUTE_LENGTH_CLASS = 8

# Maximum number of date runs for which an out-of-order track is searched for skips as a single array.
_MAX_DATE_RUNS = 128


def get_covering_date_ranges(tasks: DataFrame, parameter: str) -> list[tuple[str, str]]:
    """Return a few merged date ranges covering all tasks that set ``parameter``, for pruning the passage scan."""
    ranges = (
        _select_requests(tasks, parameter)
        .where("start_date <= end_date")
        .groupBy("start_date")
    )
    ranges = ranges.agg(F.max("end_date").alias("end_date"))
    merged = []
    sorted_ranges = ranges.orderBy("start_date").take(_MAX_DATE_RANGES + 1)
    if len(sorted_ranges) > _MAX_DATE_RANGES:
        sorted_ranges[-1] = (
            sorted_ranges[-1].start_date,
            ranges.agg(F.max("end_date")).first()[0],
        )
    for start, end in sorted_ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def task_car_search(passages: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each task that lists plates, return all passages of those cars within its date range."""
    plates = _select_requests(tasks, "cars").select(
        "task_id", *DATE_RANGE_COLUMNS, F.explode(F.array_distinct("cars")).alias("car")
    )
    return (
        passages.join(plates, "car")
        .where(_in_date_range("date"))
        .select("task_id", *PASSAGE_FIELDS)
    )


def all_tasks_top_monitors(
    passages: DataFrame, registry: DataFrame, tasks: DataFrame
) -> DataFrame:
    """For each task that sets ``topNum``, return the top N registered monitors by traffic within its date range."""
    requests = materialize(_select_requests(tasks, "top_num"))
    daily_counts = materialize(
        filter_registered_monitors(
            passages.groupBy("date", "monitor_id").count(), registry
        )
    )
    totals = materialize(
        daily_counts.join(join_dates_to_ranges(daily_counts, requests), "date")
        .groupBy(*DATE_RANGE_COLUMNS, "monitor_id")
        .agg(F.sum("count").alias("car_count"))
        .withColumn("tier", -F.col("car_count"))
    )
    tiers = totals.groupBy(*DATE_RANGE_COLUMNS, "tier").agg(F.count("*").alias("size"))
    quotas = requests.groupBy(*DATE_RANGE_COLUMNS).agg(F.max("top_num").alias("quota"))
    candidates = totals.join(
        select_tiers_within_quota(tiers, quotas, DATE_RANGE_COLUMNS),
        [*DATE_RANGE_COLUMNS, "tier"],
    )
    ranked = select_rows_within_quota(candidates, DATE_RANGE_COLUMNS, ["monitor_id"])

    with_counts = requests.where(F.col("top_num") > 0).join(
        totals.groupBy(*DATE_RANGE_COLUMNS).count(), DATE_RANGE_COLUMNS
    )
    task_ranks = with_counts.withColumn(
        "place",
        F.explode(F.sequence(F.lit(1), F.least("top_num", "count").cast("int"))),
    )
    return task_ranks.join(ranked, [*DATE_RANGE_COLUMNS, "place"]).select(
        "task_id", "place", "monitor_id", "car_count"
    )


def all_tasks_route_counts(passages: DataFrame, tasks: DataFrame) -> DataFrame:
    """For each task with a route, count how often each route prefix was driven within the task's date range.

    A run of consecutive passages in a car's full track is counted once, with its min and max date, and reused for
    every range that covers both. Around a row whose date is out of order, filtering out other dates can also make
    non-adjacent rows adjacent. Few of these *skips* connect two consecutive monitors of a route, and only those are
    evaluated for each distinct range.

    Tracks of skewed plates, and tracks with too many date runs, fall back to row-by-row matching.
    """
    route_length = F.array_size("route")
    length_bucket = F.ceil(
        F.log(float(_ROUTE_LENGTH_CLASS), F.greatest(route_length, F.lit(2)))
    )
    requests = materialize(
        _select_requests(tasks, "route").withColumn("kind", length_bucket)
    )
    buckets = (
        requests.groupBy("kind")
        .agg(F.min("start_date"), F.max("end_date"), F.max(route_length))
        .collect()
    )
    _, start_dates, end_dates, lengths = zip(*buckets or [(1, "", "", 0)])
    steps = requests.select(
        "*", F.posexplode("route").alias("n", "monitor_id")
    ).withColumn("step", F.col("n") + 1)
    steps = steps.withColumn("prefix", F.slice("route", 1, F.col("step")))
    prefixes = materialize(
        steps.select("kind", "prefix", *DATE_RANGE_COLUMNS).distinct()
    )

    timeline = build_car_timeline(
        filter_date_range(passages, min(start_dates), max(end_dates)), "date"
    )
    tracks = materialize(_build_tracks(timeline.light))
    max_length = max(2, *lengths)
    simple_tracks = tracks.where("skips IS NOT NULL")
    runs = _extract_contiguous_runs(simple_tracks, max_length).unionByName(
        _extract_runs_with_skips(simple_tracks, prefixes, max_length),
        allowMissingColumns=True,
    )
    matches = [_matches(runs.withColumn("copies", F.lit(1)), prefixes)]
    matches += _match_routes_by_row(
        timeline, tracks.where("skips IS NULL"), prefixes, buckets
    )
    counts = (
        reduce(DataFrame.union, matches)
        .groupBy(*prefixes.columns)
        .agg(F.sum("copies").alias("match_count"))
    )
    return (
        steps.join(counts, prefixes.columns, "left")
        .select("task_id", "step", "monitor_id", "match_count")
        .fillna(0)
    )


def _build_tracks(df: DataFrame) -> DataFrame:
    """Collect each car's ``monitors`` and ``dates`` in time order, along with its ``skips``.

    A *date run* is a maximal sequence of rows with the same date. A skip goes from the end of one date run
    (``leaves``) to the start of a later one (``resumes``), over date runs whose dates do not lie between those two.
    ``skips`` is null if the track is out of order and has too many date runs to enumerate them.
    """
    track = F.sort_array(
        F.collect_list(F.struct("second", "monitor_id", "date"))
    ).alias("track")
    monitors, dates, run_starts, run_dates = map(
        F.col, ("monitors", "dates", "firsts", "days")
    )

    def find_skips_from(source_date: Column, source_idx: Column) -> Column:
        def is_reachable(target_idx: Column) -> Column:
            def is_outside_range(other_date: Column) -> Column:
                return ~other_date.between(
                    F.least(source_date, run_dates[target_idx]),
                    F.greatest(source_date, run_dates[target_idx]),
                )

            skipped_dates = F.slice(
                run_dates, source_idx + 2, target_idx - source_idx - 1
            )
            return (
                (target_idx > source_idx + 1)
                & is_outside_range(run_dates[target_idx - 1])
                & F.forall(skipped_dates, is_outside_range)
            )

        def build_skip(target_idx: Column) -> Column:
            leave_idx = run_starts[source_idx + 1] - 1
            resume_idx = run_starts[target_idx]
            link = F.array(monitors[leave_idx], monitors[resume_idx])
            return F.struct(
                leave_idx.alias("leaves"),
                resume_idx.alias("resumes"),
                source_date.alias("date"),
                link.alias("link"),
            )

        return F.transform(
            F.filter(F.sequence(source_idx, F.size(run_dates) - 1), is_reachable),
            build_skip,
        )

    change_indices = F.filter(
        F.sequence(F.lit(0), F.size(dates) - 1),
        lambda i: ~dates[i].eqNullSafe(F.get(dates, i - 1)),
    )
    tracks = df.groupBy("car").agg(track)
    tracks = with_columns_no_pushdown(
        tracks, monitors=F.col("track.monitor_id"), dates=F.col("track.date")
    )
    tracks = with_columns_no_pushdown(
        with_columns_no_pushdown(tracks, firsts=change_indices),
        days=F.transform(run_starts, lambda i: dates[i]),
    )
    skips = F.when(run_dates == F.sort_array(run_dates), F.array())
    skips = skips.when(
        F.size(run_dates) <= _MAX_DATE_RUNS,
        F.flatten(F.transform(run_dates, find_skips_from)),
    )
    return tracks.select("car", monitors, dates, skips.alias("skips"))


def _extract_contiguous_runs(tracks: DataFrame, max_length: int) -> DataFrame:
    """Return the ``run`` of monitors starting at each passage of the unfiltered tracks, with its ``dates``."""
    starts = tracks.withColumn("n", F.explode(F.sequence(F.lit(1), F.size("monitors"))))
    run, dates = (
        F.slice(column, F.col("n"), max_length) for column in ("monitors", "dates")
    )
    return starts.select(
        run.alias("run"), dates.alias("dates"), F.lit(0).alias("counted")
    )


def _extract_runs_with_skips(
    tracks: DataFrame, prefixes: DataFrame, max_length: int
) -> DataFrame:
    """Return the runs that exist only after filtering to a date range, identified by ``only_for``.

    Each run is emitted at its first skip. ``counted`` is the number of steps before the skip, which the contiguous
    runs already cover.
    """
    monitors, dates, leave_idx, counted_steps = map(
        F.col, ("monitors", "dates", "leaves", "counted")
    )
    link_filter = BloomKeyFilter(
        prefixes.where(F.size("prefix") > 1).select(
            F.slice("prefix", -2, 2).alias("link")
        )
    )
    skips = link_filter.possible(tracks.select(monitors, dates, F.inline("skips")))
    range_skips = skips.join(
        broadcast_if_small(join_dates_to_ranges(skips, prefixes)), "date"
    )
    range_skips = range_skips.where(
        _in_date_range(dates[F.col("resumes")]) & ~_in_date_range(dates[leave_idx + 1])
    )
    in_range_indices = F.slice(
        F.filter(
            F.sequence(leave_idx + 1, F.size(dates) - 1),
            lambda i: _in_date_range(dates[i]),
        ),
        1,
        max_length - 1,
    )
    valid_skips = with_columns_no_pushdown(range_skips, kept=in_range_indices).where(
        F.get("kept", 0) == F.col("resumes")
    )
    starts = valid_skips.withColumn(
        "counted",
        F.explode(F.sequence(F.lit(1), F.least(leave_idx + 1, F.lit(max_length - 1)))),
    )
    leading_monitors, leading_dates = (
        F.slice(column, leave_idx + 2 - counted_steps, counted_steps)
        for column in (monitors, dates)
    )
    run = F.concat(leading_monitors, F.transform("kept", lambda i: monitors[i]))
    starts = starts.where(F.forall(leading_dates, _in_date_range))
    return starts.select(
        run.alias("run"), counted_steps, _date_range_key().alias("only_for")
    )


def _match_routes_by_row(
    timeline: Timeline, tracks: DataFrame, prefixes: DataFrame, buckets: list[Row]
) -> list[DataFrame]:
    """Compute ``_matches`` row by row for the timeline's skewed plates and the given ``tracks``.

    Each route length bucket is matched in a separate pass. Long routes need a large lookahead, so their passes
    include only the cars seen at the first monitor of one of those routes.
    """
    row_count = tracks.agg(F.sum(F.size("dates"))).first()[0] or 0
    if not row_count and timeline.heavy is None:
        return []
    stops = tracks.select(
        "car", F.posexplode(F.arrays_zip("monitors", "dates"))
    ).selectExpr(
        "car",
        "bigint(pos) AS second",
        "col.monitors AS monitor_id",
        "col.dates AS date",
        "1L AS copies",
        "0L AS slice",
    )
    stops = materialize(stops) if row_count else stops.limit(0)
    timeline = replace(timeline, light=repartition_by_size(stops, row_count, "car"))
    matches = []
    for bucket, start_date, end_date, max_length in buckets:
        bucket_prefixes = prefixes.where(F.col("kind") == bucket)
        filtered = timeline.where(F.col("date").between(start_date, end_date))
        if bucket > 1:
            origin_passages = filtered.rows().join(
                bucket_prefixes.select(F.get("prefix", 0).alias("monitor_id")),
                "monitor_id",
                "left_semi",
            )
            cars = broadcast_if_small(origin_passages.select("car").distinct())
            filtered = filtered.transform(
                lambda df, cars=cars: df.join(cars, "car", "left_semi")
            )
        matches.append(
            _matches(
                _runs(
                    filtered, bucket_prefixes, reach=max(max_length, 2) - 1
                ).withColumn("counted", F.lit(0)),
                bucket_prefixes,
            )
        )
    return matches


def _matches(runs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return partial counts (``copies``) that sum to the number of matches per requested prefix and date range."""
    dates = F.slice("dates", 1, F.col("step"))
    date_bounds = F.array_min(dates).alias("date"), F.array_max(dates).alias(
        "last_date"
    )
    prefix_counts = (
        _explode_requested_prefixes(runs, prefixes)
        .groupBy("only_for", "prefix", *date_bounds)
        .agg(F.sum("copies").alias("copies"))
    )
    matches_range = F.coalesce(
        F.col("only_for") == _date_range_key(),
        _in_date_range("date") & _in_date_range("last_date"),
    )
    return (
        prefix_counts.join(prefixes, "prefix")
        .where(matches_range)
        .select(*prefixes.columns, "copies")
    )


def join_dates_to_ranges(dates: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each distinct ``date`` to every distinct range that contains it, using string comparison.

    A string between two bounds starts with their common prefix, so that prefix serves as an equi-join key.
    """
    start, end = (F.col(bound) for bound in DATE_RANGE_COLUMNS)
    lengths = F.sequence(F.lit(0), F.lit(_DATE_STRING_LENGTH))
    common_prefix_length = F.array_max(
        F.filter(lengths, lambda length: F.left(start, length) == F.left(end, length))
    )
    date_prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("date", length))
    )
    keyed_ranges = (
        ranges.select(*DATE_RANGE_COLUMNS)
        .distinct()
        .withColumn("stem", F.left(start, common_prefix_length))
    )
    keyed_dates = (
        dates.select("date").distinct().withColumn("stem", F.explode(date_prefixes))
    )
    return (
        keyed_dates.join(keyed_ranges, "stem")
        .where(_in_date_range("date"))
        .drop("stem")
    )


def _select_requests(tasks: DataFrame, parameter: str) -> DataFrame:
    return (
        parse_task_requests(tasks)
        .select("task_id", *DATE_RANGE_COLUMNS, parameter)
        .dropna()
    )


def _in_date_range(date: Column | str) -> Column:
    return as_column(date).between(F.col("start_date"), F.col("end_date"))


def _date_range_key() -> Column:
    return F.concat_ws(" ", F.length("start_date"), *DATE_RANGE_COLUMNS)


def _runs(timeline: Timeline, ranges: DataFrame, reach: int) -> DataFrame:
    """Return the ``run`` of monitors starting at each passage.

    A range-independent run is emitted once, with its ``dates``. A run affected by out-of-order dates (``tangled``)
    is emitted once per date range, with the range key in ``only_for``.
    """
    date_range_keys = join_dates_to_ranges(timeline.rows(), ranges).select(
        "date", _date_range_key().alias("only_for")
    )
    range_key_or_null = F.explode(F.array("only_for", F.lit(None))).alias("only_for")
    range_lookup = broadcast_if_small(
        date_range_keys.select("date", range_key_or_null).distinct()
    )
    is_range_independent = F.col("only_for").isNull()

    def build_lookahead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "run": lookahead_values("monitor_id", window, reach),
            "dates": lookahead_values("plain_date", window, reach),
        }

    return (
        _add_out_of_order_distance(timeline.unfolded_for_runs(reach + 1), reach)
        .transform(
            lambda df: df.join(range_lookup, "date").where(
                is_range_independent | F.col("near_kink")
            )
        )
        .with_columns({"plain_date": F.when(is_range_independent, F.col("date"))})
        .regrouped(["only_for"], ["position"])
        .look(build_lookahead_columns, ahead=reach)
        .rows()
        .where(is_range_independent != F.col("tangled"))
    )


def _add_out_of_order_distance(timeline: Timeline, reach: int) -> Timeline:
    """Add each row's ``position`` and flags for its proximity to rows with out-of-order dates.

    A row is out of order if an earlier row has a later date or a later row has an earlier date. Rows that a date
    filter removes from between retained rows are always out of order, and they begin and end at a boundary
    (``kink``): an out-of-order row adjacent to a different date. ``tangled`` rows have a boundary within the next
    ``reach`` rows. For any date range, their next ``reach`` retained rows are all flagged ``near_kink``.
    """
    date = F.col("date")
    is_out_of_order = (date < F.col("latest_before")) | (date > F.col("earliest_after"))

    def flag_boundaries(window: WindowSpec) -> dict[str, Column]:
        return {
            "kink": is_out_of_order
            & ((date != F.lag(date).over(window)) | (date != F.lead(date).over(window)))
        }

    def flag_proximity(window: WindowSpec) -> dict[str, Column]:
        return {
            "tangled": F.bool_or("kink")
            .over(window.rowsBetween(1, reach))
            .eqNullSafe(True),
            "near_kink": F.bool_or("kink").over(window.rowsBetween(-reach, reach)),
        }

    with_date_bounds = timeline.remaining_min("earliest_after", date).running_max(
        "latest_before", date
    )
    flagged = (
        with_date_bounds.running_sum("position", F.lit(1))
        .settled()
        .look(flag_boundaries, behind=1, ahead=1)
    )
    return flagged.look(flag_proximity, behind=reach, ahead=reach)


def _explode_requested_prefixes(runs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Explode each run into one row per ``prefix`` that is not yet ``counted`` and may be requested by a task.

    Prefix length is capped at the length of the longest route that starts with the same two monitors.
    """
    max_depths = prefixes.groupBy(F.slice("prefix", 1, 2).alias("opening")).agg(
        F.max(F.size("prefix")).alias("depth")
    )
    with_depth = runs.join(
        broadcast_if_small(max_depths), F.slice("run", 1, 2) == F.col("opening"), "left"
    )
    depth = F.least(F.coalesce("depth", F.lit(1)), F.size("run"))
    exploded = with_depth.withColumn(
        "step", F.explode(F.sequence(F.lit(1), depth))
    ).where("step > counted")
    return BloomKeyFilter(prefixes.select("prefix")).possible(
        exploded.withColumn("prefix", F.slice("run", 1, F.col("step")))
    )
