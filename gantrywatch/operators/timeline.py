"""Skew-tolerant window functions over each car's rows in time order.

``Window.partitionBy("car")`` sends all rows of a plate to one task. That works for real cars, but a
camera's default reading can account for billions of rows. A ``Timeline`` therefore has two parts:

* ``light`` holds the non-skewed plates, which use an ordinary window: one shuffle and one sort;
* ``heavy`` holds the skewed plates, which are deduplicated with a count before the shuffle and split into
  time slices that run in parallel. Only slice boundary rows, or one total per slice, go through a per-plate window.

A plate with n rows gets about sqrt(n) slices, so neither the slice size nor the number of boundary rows grows
faster than sqrt(n). Whether a plate is treated as skewed affects only the query plan, never the result.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from gantrywatch.operators.filters import filter_non_empty, filter_valid_time
from gantrywatch.operators.joins import fits_broadcast
from gantrywatch.operators.sizing import repartition_by_size
from gantrywatch.scratch import materialize

SKEW_THRESHOLD_SETTING = "spark.gantrywatch.heavyPlateRows"
DEFAULT_SKEW_THRESHOLD = 50_000

# Maximum number of plates to slice. Any plate beyond this limit holds less than 0.1% of the rows.
MAX_SKEWED_PLATES = 1000

# Expected number of sampled rows for a plate that is exactly at the skew threshold.
_SAMPLE_ROWS_AT_THRESHOLD = 100

# Number of copies per chunk when the expansion of a deduplicated row is spread across tasks.
_COPIES_PER_CHUNK = 10_000


def find_skewed_plates(df: DataFrame) -> list[str]:
    """Return the plates with too many rows for a single task."""
    return estimate_skew_and_size(df)[0]


def estimate_skew_and_size(df: DataFrame) -> tuple[list[str], int]:
    """Return the skewed plates and the estimated number of rows that have a plate.

    Like a range partitioner, this triggers a job that estimates sizes from a small sample of one column.
    """
    fraction, _ = _get_sampling_params(df)
    sampled = filter_non_empty(df.select("car").sample(fraction, seed=0), "car")
    skewed_plates, estimated_rows = _collect_skew_stats(
        sampled.rollup("car").agg(F.count("*").alias("probes"))
    )
    return [plate.car for plate in skewed_plates], estimated_rows


def _collect_skew_stats(sample_counts: DataFrame) -> tuple[list[Row], int]:
    """Collect the skewed plates and the estimated row count from the sample counts (``probes``) per ``car``.

    The row with a null ``car`` holds the rollup total.
    """
    fraction, min_samples = _get_sampling_params(sample_counts)
    top_rows = (
        sample_counts.where(F.col("probes") >= min_samples)
        .orderBy(F.desc("probes"), "car")
        .take(MAX_SKEWED_PLATES + 1)
    )
    return top_rows[1:], round(top_rows[0].probes / fraction) if top_rows else 0


def _get_sampling_params(df: DataFrame) -> tuple[float, int]:
    """Return the sampling fraction and the minimum number of sampled rows that marks a plate as skewed."""
    threshold = int(
        df.sparkSession.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD))
    )
    return min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold), min(
        threshold, _SAMPLE_ROWS_AT_THRESHOLD
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``. Each row represents ``copies`` identical input rows.

    ``size`` is the estimated input row count and determines the number of partitions.
    """

    light: DataFrame
    heavy: DataFrame | None
    keys: tuple[str, ...]
    order: tuple[str, ...]
    size: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[str], heavy: Collection[str], size: int = 0
    ) -> "Timeline":
        """Build a timeline from rows with ``car`` and ``second`` columns, slicing the skewed plates in ``heavy``.

        ``order`` must start with ``second`` and define a total order over the distinct rows of a car.
        """
        is_skewed = F.col("car").isin(list(heavy)) if heavy else F.lit(False)
        default_columns = {
            "copies": F.lit(1).cast("long"),
            "slice": F.lit(0).cast("long"),
        }
        light = repartition_by_size(df.where(~is_skewed), size, "car").withColumns(
            default_columns
        )
        return cls(
            light,
            _deduplicate_and_slice(df.where(is_skewed)) if heavy else None,
            ("car",),
            tuple(order),
            size,
        )

    def rows(self) -> DataFrame:
        """Return the union of both parts as one DataFrame."""
        return (
            self.light if self.heavy is None else self.light.unionByName(self.heavy)
        ).drop("slice")

    def parts(self) -> tuple["Timeline", "Timeline | None"]:
        """Split into a non-skewed and a skewed timeline. The latter is None if no plates are skewed."""
        return replace(self, heavy=None), (
            None if self.heavy is None else replace(self, light=self.light.limit(0))
        )

    def summarize(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an aggregation whose grouping keys include ``car``. The non-skewed part needs no extra shuffle."""
        return self.transform(aggregate).rows()

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply a filter, projection or join that preserves the key, order, ``slice`` and ``copies`` columns."""
        return replace(
            self,
            light=func(self.light),
            heavy=None if self.heavy is None else func(self.heavy),
        )

    def with_columns(self, columns: dict[str, Column]) -> "Timeline":
        """Add or replace columns that depend only on the current row."""
        return self.transform(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> "Timeline":
        """Filter rows. The rows on either side of a removed row become adjacent."""
        return self.transform(lambda df: df.where(condition))

    def settled(self) -> "Timeline":
        """Materialize the skewed part. Every step reads it twice, so long chains need this to avoid recomputation."""
        return (
            self if self.heavy is None else replace(self, heavy=materialize(self.heavy))
        )

    def regrouped(self, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Partition each car's rows further by ``keys``. The new ``order`` must still be chronological."""
        return replace(self, keys=(*self.keys, *keys), order=tuple(order))

    def look(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        behind: int = 0,
        ahead: int = 0,
    ) -> "Timeline":
        """Add window columns that read at most ``behind`` preceding and ``ahead`` following rows."""
        light = self.light.withColumns(build_columns(self._window()))
        if self.heavy is None:
            return replace(self, light=light)
        slice_window = self._window("slice")

        def is_near_boundary(preceding: int, following: int) -> Column:
            return (
                F.lag("slice", preceding).over(slice_window).isNull()
                | F.lead("slice", following).over(slice_window).isNull()
            )

        context_size = behind + ahead
        flagged = self.heavy.withColumns(
            {
                "_cut_off": is_near_boundary(behind, ahead),
                "_context": is_near_boundary(context_size, context_size),
            }
        )
        interior_rows = flagged.withColumns(build_columns(slice_window)).where(
            ~F.col("_cut_off")
        )
        boundary_rows = (
            flagged.where("_context")
            .withColumns(build_columns(self._window()))
            .where("_cut_off")
        )
        return replace(
            self,
            light=light,
            heavy=interior_rows.unionByName(boundary_rows).drop("_cut_off", "_context"),
        )

    def with_previous(self, *columns: str) -> "Timeline":
        """Add ``prev_<column>`` with the previous row's value, or null for the first row."""
        return self.look(
            lambda window: {
                f"prev_{name}": F.lag(name).over(window) for name in columns
            },
            behind=1,
        )

    def running_sum(self, name: str, value: Column) -> "Timeline":
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        return self._running(
            name,
            value,
            F.sum,
            lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
            F.asc,
        )

    def running_max(self, name: str, value: Column) -> "Timeline":
        """Add the cumulative maximum of ``value``, including the current row."""
        return self._running(name, value, F.max, F.greatest, F.asc)

    def remaining_min(self, name: str, value: Column) -> "Timeline":
        """Add the minimum of ``value`` over the current row and all following rows."""
        return self._running(name, value, F.min, F.least, F.desc)

    def unfolded(self) -> DataFrame:
        """Expand deduplicated rows into one row per copy, numbered from 0 in ``copy_no``."""
        light = self.light.withColumn("copy_no", F.lit(0).cast("long"))
        if self.heavy is None:
            return light.drop("slice")
        last_copy_no = F.col("copies") - 1
        chunks = self.heavy.withColumn(
            "_chunk",
            F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(_COPIES_PER_CHUNK))),
        )
        copy_numbers = F.sequence(
            "_chunk", F.least(F.col("_chunk") + _COPIES_PER_CHUNK - 1, last_copy_no)
        )
        heavy = chunks.repartition(*self.keys, "slice", "_chunk").withColumn(
            "copy_no", F.explode(copy_numbers)
        )
        return light.unionByName(heavy.drop("_chunk")).drop("slice")

    def unfolded_for_runs(self, length: int) -> "Timeline":
        """Expand just enough duplicates to produce every run of ``length`` consecutive rows.

        The last ``length`` copies become separate rows. All earlier copies start the same run as the first of
        those rows, so they are counted in its ``copies``.
        """
        if self.heavy is None:
            return self
        expanded_count = F.least("copies", F.lit(length))
        numbered = self.heavy.withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), expanded_count))
        )
        weight = F.when(
            F.col("copy_no") == 1, F.col("copies") - expanded_count + 1
        ).otherwise(1)
        light = self.light.withColumn("copy_no", F.lit(1).cast("long"))
        return replace(
            self,
            light=light,
            heavy=numbered.withColumn("copies", weight),
            order=(*self.order, "copy_no"),
        )

    def _window(
        self, *extra_keys: str, direction: Callable[[str], Column] = F.asc
    ) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(direction, self.order)
        )

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> "Timeline":
        def accumulate(*extra_keys: str) -> Column:
            frame = self._window(*extra_keys, direction=direction).rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            return aggregate(value).over(frame)

        light = self.light.withColumn(name, accumulate())
        if self.heavy is None:
            return replace(self, light=light)
        slice_keys = [*self.keys, "slice"]
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = self.heavy.groupBy(*slice_keys).agg(
            aggregate(value).alias("_total")
        )
        preceding_totals = slice_totals.select(
            *slice_keys,
            aggregate(F.col("_total")).over(preceding_slices).alias("_carried"),
        )
        heavy = self.heavy.join(preceding_totals, slice_keys).withColumn(
            name, combine(accumulate("slice"), F.col("_carried"))
        )
        return replace(self, light=light, heavy=heavy.drop("_carried"))


def lookahead_values(column: str, window: WindowSpec, ahead: int) -> Column:
    """Collect a non-null column over the current row and up to ``ahead`` following rows, for ``Timeline.look``."""
    return F.collect_list(column).over(window.rowsBetween(Window.currentRow, ahead))


def build_car_timeline(passages: DataFrame, *extra_columns: str) -> Timeline:
    """Build a timeline of each car's passages, ordered by ``second``, ``monitor_id`` and then ``extra_columns``.

    Passages without a car, a monitor or a valid time are dropped.
    """
    order = ("second", "monitor_id", *extra_columns)
    valid_passages = filter_valid_time(passages, "car", "monitor_id").select(
        "car", *order
    )
    return Timeline.of(valid_passages, order, *estimate_skew_and_size(passages))


def build_cohort_timeline(passages: DataFrame, cohort_condition: Column) -> Timeline:
    """Like ``build_car_timeline``, but only for cars with a passage that satisfies ``cohort_condition``.

    A single pass finds both the cohort and the skewed plates. A small cohort is broadcast to filter the passages
    before the shuffle. A large one is joined after the shuffle by car, which the timeline needs anyway.
    """
    fraction, min_samples = _get_sampling_params(passages)
    flagged = filter_non_empty(passages, "car").select(
        "car", cohort_condition.alias("member"), (F.rand(0) < fraction).alias("probed")
    )
    aggregates = F.count_if("member").alias("visits"), F.count_if("probed").alias(
        "probes"
    )
    car_stats = flagged.where("member OR probed").rollup("car").agg(*aggregates)
    car_stats = materialize(car_stats.where(f"visits > 0 OR probes >= {min_samples}"))
    cohort = car_stats.where("visits > 0 AND car IS NOT NULL").select("car")
    skewed_plates, estimated_rows = _collect_skew_stats(car_stats)

    def build_timeline(df: DataFrame) -> Timeline:
        valid_passages = filter_valid_time(df, "car", "monitor_id").select(
            "car", "second", "monitor_id"
        )
        return Timeline.of(
            valid_passages,
            ("second", "monitor_id"),
            [plate.car for plate in skewed_plates if plate.visits],
            estimated_rows,
        )

    if fits_broadcast(cohort):
        return build_timeline(passages.join(F.broadcast(cohort), "car", "left_semi"))
    timeline = build_timeline(
        passages.where(
            ~F.col("car").isin(
                [plate.car for plate in skewed_plates if not plate.visits]
            )
        )
    )
    # Use an inner join: Spark would push a semi join below the timeline's shuffle, adding another shuffle.
    return replace(
        timeline,
        light=timeline.light.join(
            repartition_by_size(cohort, estimated_rows, "car").hint("shuffle_hash"),
            "car",
        ),
    )


def _deduplicate_and_slice(df: DataFrame) -> DataFrame | None:
    """Deduplicate rows with a count, and assign time slices sized from each plate's 10th-90th percentile time span."""
    deduplicated = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    percentiles = F.percentile_approx("second", [0.1, 0.9], 100)
    length = F.greatest(
        F.lit(1), F.floor((percentiles[1] - percentiles[0]) / F.sqrt(F.count("*")))
    )
    slice_lengths = deduplicated.groupBy("car").agg(length).collect()
    if not slice_lengths:
        return None
    slice_length_by_car = F.create_map(
        *(F.lit(value) for row in slice_lengths for value in row)
    )
    return deduplicated.withColumn(
        "slice", F.floor(F.col("second") / slice_length_by_car[F.col("car")])
    )
