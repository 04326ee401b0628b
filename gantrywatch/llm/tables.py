"""Shared Spark helpers for corpus-wide jobs: surrogate keys, intermediate tables and skew-tolerant joins."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from gantrywatch.scratch import materialize, new_scratch_path, get_scratch_dir, written
from gantrywatch.session import temporary_settings
from gantrywatch.sources.files import StagingFolder

_WRITE_CONF = {
    # Shuffle files are as large as the corpus and are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time. Larger batches only waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# For tables with multi-megabyte rows. By default Parquet buffers 100 rows on write and reads 128 MB at a time.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}

# Approximate size of each broadcast block of queries.
QUERY_BLOCK_BYTES = 32 << 20


def with_surrogate_key(
    rows: DataFrame, id_column: str, content_column: str
) -> DataFrame:
    """Add a unique long ``key`` that increases with the id. Null ids sort last; ties are broken by content hash.

    Unique integer ids are used as keys directly. Only otherwise are the rows sorted and materialized to number them.
    """
    if isinstance(rows.schema[id_column].dataType, IntegralType):
        row_count, distinct_id_count = rows.agg(
            F.count("*"), F.count_distinct(id_column)
        ).first()
        if row_count == distinct_id_count:
            return rows.withColumn("key", F.col(id_column).cast("long"))
    row_id = F.monotonically_increasing_id()
    sort_keys = F.col(id_column).asc_nulls_last(), F.xxhash64(content_column), "key"
    return materialize(
        materialize(rows.withColumn("key", row_id))
        .orderBy(*sort_keys)
        .withColumn("key", row_id)
    )


class Corpus:
    """A document table with a unique surrogate ``key`` and the original columns nested in a ``row`` struct."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self.rows = with_surrogate_key(
            docs.select("doc_id", text_or_empty(), F.struct("*").alias("row")),
            "doc_id",
            "text",
        )
        self.texts = self.rows.select("key", "text")
        self.ids = self.rows.select("key", "doc_id")

    def without(self, keys: DataFrame) -> DataFrame:
        """Return the original documents, excluding those whose key is in ``keys``."""
        return self.rows.join(keys.select("key"), "key", "left_anti").select("row.*")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return the column's data type as a DDL string."""
    return rows.schema[column].dataType.simpleString()


def join_with_aggregate(
    rows: DataFrame, aggregate: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with an aggregate grouped by the join key, in a way that lets Spark split skewed partitions.

    A join that reuses the aggregate's partitioning cannot be split, so the aggregate is rebalanced first.
    """
    return rows.join(aggregate.hint("rebalance"), on, how)


def iter_query_blocks(
    rows: DataFrame, key: str, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect materialized queries one block of about ``block_bytes`` at a time, hash-partitioned by ``key``."""
    num_blocks = (rows.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
    return (
        rows.where(F.pmod(F.xxhash64(key), F.lit(num_blocks)) == block_id).toArrow()
        for block_id in range(num_blocks)
    )


def write_segments(segments: DataFrame, path: str) -> DataFrame:
    """Write an index with one large row per segment to a new directory and read it back."""
    with temporary_settings(segments.sparkSession, _LARGE_ROW_PARQUET_OPTIONS):
        return _written(segments, path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory, where they outlive the job and survive executor loss."""
    return _written(rows, new_scratch_path(rows.sparkSession, purpose))


class Workspace:
    """A per-job scratch subdirectory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = StagingFolder(spark, get_scratch_dir(spark).rstrip("/"))
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        """Return an unused path in the workspace."""
        self._tables += 1
        return f"{self._folder.path}/{self._tables}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to an intermediate table and read it back."""
        return _written(rows, self.new_path())

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` with ``store``, then delete all earlier tables."""
        previous_folder, self._folder = self._folder, StagingFolder(
            self._folder.spark, self._folder.parent
        )
        try:
            return self.store(rows)
        finally:
            previous_folder.discard()


def _written(rows: DataFrame, path: str) -> DataFrame:
    with temporary_settings(rows.sparkSession, _WRITE_CONF):
        return written(rows, path)
