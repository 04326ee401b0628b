"""Access to the input tables in Parquet files, the Spark catalog or a relational database."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch import schemas
from gantrywatch.functions.times import FALLBACK_PARTITION, day_partition
from gantrywatch.sources import catalog, files
from gantrywatch.sources.database import Database
from gantrywatch.sources.partitioned import PartitionedTable

FILED_DAY = "filed_day"
DEFAULT_CATALOG_DATABASE = "traffic"


@dataclass(frozen=True)
class Warehouse:
    """A directory that stores each table as ``NAME.parquet``, either a single file or a directory of files.

    If ``catalog_database`` is set, the passages and the registry are read from that Spark catalog database
    instead, and are first registered from the directory if the session's catalog lacks them. If
    ``database`` is set, the tasks and area names are read from a relational database.

    Once the passages are partitioned by day, all read paths follow their commit log.
    """

    spark: SparkSession
    folder: str
    catalog_database: str | None = None
    database: Database | None = None

    def path(self, name: str) -> str:
        """Return the path of a table in the warehouse directory."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def enter_in_catalog(self) -> None:
        """Register the tables in ``catalog_database`` if any is missing; otherwise sync the passage table."""
        if not self.catalog_database:
            return
        table_names = [
            self.catalog_name(table) for table in (schemas.PASSAGES, schemas.REGISTRY)
        ]
        if not all(map(self.spark.catalog.tableExists, table_names)):
            if not files.exists(self.spark, self.path(schemas.PASSAGES)):
                raise FileNotFoundError(
                    f"{self.folder} holds no passages to enter in the catalog; load them first."
                )
            register_tables(self)
        else:
            catalog.sync_catalog_table(self.passage_table(), table_names[0])

    def catalog_name(self, table: str) -> str:
        """Return a table's qualified name in the Spark catalog."""
        return f"{self.catalog_database or DEFAULT_CATALOG_DATABASE}.{table}"

    def table(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``gantrywatch.schemas``."""
        if self.database and name in (schemas.TASKS, schemas.AREAS):
            return self.database.read(name)
        if self.catalog_database and name in (schemas.PASSAGES, schemas.REGISTRY):
            self.enter_in_catalog()
            return self.spark.table(self.catalog_name(name))
        if name == schemas.PASSAGES and self.is_partitioned():
            return self.passage_table().read()
        return self.spark.read.schema(schemas.SCHEMAS[name]).parquet(self.path(name))

    def passages(
        self,
        date_range: tuple[str, str] | None = None,
        late_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read all passages, or those with a ``date`` in the inclusive ``date_range``, pruning other partitions.

        ``late_df`` adds late-arriving passages that are not stored yet.
        """
        return self.passages_within([date_range] if date_range else None, late_df)

    def passages_within(
        self,
        date_ranges: Sequence[tuple[str, str]] | None,
        late_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``passages``, but for multiple date ranges."""

        def in_date_ranges(date: Column) -> Column:
            return reduce(
                or_,
                (date.between(*bounds) for bounds in date_ranges or ()),
                F.lit(date_ranges is None),
            )

        df = self.table(schemas.PASSAGES)
        if FILED_DAY in df.columns:
            df = df.where(
                in_date_ranges(F.col(FILED_DAY))
                | (F.col(FILED_DAY) == FALLBACK_PARTITION)
            )
        df = df.select(*schemas.PASSAGE_FIELDS)
        return (df if late_df is None else df.unionByName(late_df)).where(
            in_date_ranges(F.col("date"))
        )

    def registry(self) -> DataFrame:
        """Read the registry of expected cameras per monitor."""
        return self.table(schemas.REGISTRY)

    def areas(self) -> DataFrame:
        """Read the area name lookup table."""
        return self.table(schemas.AREAS)

    def tasks(self) -> DataFrame:
        """Read the analysis requests."""
        return self.table(schemas.TASKS)

    def passage_table(self) -> PartitionedTable:
        """Return the passage table that jobs write to. Its schema matches the output of ``to_storage_format``."""
        schema = (
            f"{schemas.SCHEMAS[schemas.PASSAGES]}, origin string, {FILED_DAY} string"
        )
        return PartitionedTable(
            self.spark,
            self.path(schemas.PASSAGES),
            schema,
            FILED_DAY,
            self._update_catalog,
        )

    def partitioned_passages(self) -> PartitionedTable:
        """Return ``passage_table`` for jobs that require partitioning. Raises if it has unpartitioned files."""
        if self._has_plain_files():
            raise ValueError(
                f"{self.path(schemas.PASSAGES)} is not partitioned by day; export and load it once."
            )
        return self.passage_table()

    def is_partitioned(self) -> bool:
        """Return whether the passages are partitioned by day, which enables partition pruning."""
        if self.catalog_database:
            return FILED_DAY in self.table(schemas.PASSAGES).columns
        return not self._has_plain_files() and files.exists(
            self.spark, self.path(schemas.PASSAGES)
        )

    def _has_plain_files(self) -> bool:
        names = files.list_names(self.spark, self.path(schemas.PASSAGES))
        return not all(name.startswith(("_", ".", f"{FILED_DAY}=")) for name in names)

    def _update_catalog(self) -> None:
        name = self.catalog_name(schemas.PASSAGES)
        if catalog.get_registered_path(self.spark, name) == files.qualify_path(
            self.spark, self.path(schemas.PASSAGES)
        ):
            catalog.enter_table(self.passage_table(), name)


def register_tables(warehouse: Warehouse) -> None:
    """Register the warehouse's passages and registry in the catalog, replacing any existing definitions."""
    spark = warehouse.spark
    name = warehouse.catalog_database or DEFAULT_CATALOG_DATABASE
    path = files.qualify_path(spark, warehouse.folder)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": path},
    )
    catalog.enter_table(
        warehouse.partitioned_passages(), warehouse.catalog_name(schemas.PASSAGES)
    )
    schema_and_path = schemas.SCHEMAS[schemas.REGISTRY], warehouse.path(
        schemas.REGISTRY
    )
    catalog.register_external_table(
        spark, warehouse.catalog_name(schemas.REGISTRY), *schema_and_path
    )


def to_storage_format(passages: DataFrame, origin: str = "stored") -> DataFrame:
    """Select the passage fields and add the partition column and ``origin``: 'stored' (a load), 'upload' or 'feed'."""
    return passages.select(
        *schemas.PASSAGE_FIELDS,
        F.lit(origin).alias("origin"),
        day_partition("date").alias(FILED_DAY),
    )
