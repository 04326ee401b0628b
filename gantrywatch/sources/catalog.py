"""Register stored tables in the Spark catalog.

A partitioned table is registered as a view over an external table with one partition per folder. New folders are
registered first, then a single view update switches to them atomically. The view therefore always exposes one complete
snapshot, even if a job is interrupted. Superseded folders stay registered for in-flight reads.
"""

import hashlib
import threading
from dataclasses import replace

from pyspark.sql import SparkSession

from gantrywatch.sources import files
from gantrywatch.sources.partitioned import PartitionedTable

_PATH = "gantrywatch.path"
_COMMIT = "gantrywatch.commit"

_catalog_lock = threading.Lock()


def register_external_table(
    spark: SparkSession, name: str, schema: str, path: str
) -> None:
    """Register a plain Parquet folder as the external table ``name``."""
    _drop_external(spark, name)
    sql_args = {"name": name, "path": files.qualify_path(spark, path)}
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema}) USING parquet LOCATION :path",
        sql_args,
    )


def enter_table(table: PartitionedTable, name: str) -> None:
    """Register the table's latest commit as ``name``, retrying if a writer commits concurrently."""
    with _catalog_lock:
        while _register_latest_commit(table, name) != table.last_commit().number:
            pass


def get_registered_path(spark: SparkSession, name: str) -> str | None:
    """Return the table path for ``name``, or None if it was not registered by ``enter_table``."""
    return (
        _get_table_properties(spark, name).get(_PATH)
        if spark.catalog.tableExists(name)
        else None
    )


def sync_catalog_table(template: PartitionedTable, name: str) -> None:
    """Sync a catalog entry with the latest commit made to its table path by any session.

    ``template`` provides the table's schema. Entries not registered by ``enter_table`` are left unchanged.
    """
    properties = _get_table_properties(template.spark, name)
    if _PATH not in properties:
        return
    table = replace(template, path=properties[_PATH])
    if properties.get(_COMMIT) != str(table.last_commit().number):
        enter_table(table, name)
    table.spark.catalog.refreshTable(_ExternalTable(table, name).name)


def _register_latest_commit(table: PartitionedTable, name: str) -> int:
    spark = table.spark
    path = files.qualify_path(table.spark, table.path)
    is_view = _get_table_type(spark, name) == "VIEW"
    if not is_view:
        _drop_external(spark, name)
    # List partitions before reading the commit, so folders from a later commit are never mistaken for obsolete ones.
    external_table = _ExternalTable(table, name)
    registered = external_table.open(path)
    commit = table.last_commit()
    active_locations = {
        (value, _hash_location(f"{path}/{folder}")): f"{path}/{folder}"
        for value, folders in table.folders(commit).items()
        for folder in folders
    }
    external_table.add(
        {
            key: location
            for key, location in active_locations.items()
            if key not in registered
        }
    )

    folder_ids = ", ".join(["NULL", *(f"'{folder}'" for _, folder in active_locations)])
    view_query = f"SELECT * EXCEPT (folder) FROM {external_table.name} WHERE folder IN ({folder_ids})"
    spark.sql(
        f"{'ALTER' if is_view else 'CREATE'} VIEW {_quote_identifier(name)} AS {view_query}"
    )
    properties_sql = f"'{_PATH}' = :path, '{_COMMIT}' = '{commit.number}'"
    spark.sql(
        f"ALTER VIEW {_quote_identifier(name)} SET TBLPROPERTIES ({properties_sql})",
        {"path": path},
    )

    retired = {_hash_location(f"{path}/{folder}") for folder in commit.retired}
    external_table.forget(
        {
            (value, folder)
            for value, folder in registered - active_locations.keys()
            if folder not in retired
        }
    )
    spark.catalog.refreshTable(external_table.name)
    return commit.number


def _hash_location(location: str) -> str:
    return hashlib.sha256(location.encode()).hexdigest()[:16]


class _ExternalTable:
    """The external table backing a catalog view. Dropping a partition does not delete its files."""

    def __init__(self, table: PartitionedTable, name: str):
        self._table = table
        self._spark = table.spark
        self.name = _quote_identifier(f"{name}_folders")

    def open(self, path: str) -> set[tuple[str, ...]]:
        """Create the table if it does not exist and return the partition values of its registered folders."""
        _require_external(self._spark, self.name)
        ddl = f"({self._table.schema}, folder string) USING parquet PARTITIONED BY ({self._table.partition}, folder)"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {ddl} LOCATION :path",
            {"path": path},
        )
        partitions = self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            tuple(part.partition("=")[2] for part in row.partition.split("/"))
            for row in partitions
        }

    def add(self, locations: dict[tuple[str, str], str]) -> None:
        if locations:
            clauses = " ".join(
                f"{self._clause(value, folder)} LOCATION :at_{folder}"
                for value, folder in locations
            )
            sql_args = {
                f"at_{folder}": location for (_, folder), location in locations.items()
            }
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}", sql_args
            )

    def forget(self, keys: set[tuple[str, ...]]) -> None:
        if keys:
            self._spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(self._clause(*key) for key in keys)}"
            )

    def _clause(self, value: str, folder: str) -> str:
        return f"PARTITION ({self._table.partition} = '{value}', folder = '{folder}')"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _require_external(spark: SparkSession, name: str) -> None:
    """Raise if ``name`` exists and is not an external table, since dropping a managed table would delete its data."""
    if _get_table_type(spark, name) not in (None, "EXTERNAL"):
        raise ValueError(
            f"{name} exists and is not an external table; choose another catalog database."
        )


def _drop_external(spark: SparkSession, name: str) -> None:
    _require_external(spark, name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect())


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
