"""Read and write relational database tables through Spark's JDBC connector."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from gantrywatch.scratch import materialize

SETTINGS_PREFIX = "spark.gantrywatch.jdbc."

# Rows per insert batch and maximum concurrent connections per write.
WRITE_DEFAULTS = {"batchsize": "500", "numPartitions": "10"}

_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database configured by JDBC connector options such as ``url``, ``user`` and ``password``."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's ``spark.gantrywatch.jdbc.<option>`` settings."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"No database is configured: set {SETTINGS_PREFIX}url.")
        return cls(spark, options)

    def read(self, table: str, task_id: int | None = None) -> DataFrame:
        """Read a table, optionally filtered by ``task_id``."""
        df = (
            self.spark.read.format("jdbc").options(**self.options, dbtable=table).load()
        )
        return df if task_id is None else df.where(df.task_id == task_id)

    def append(
        self, df: DataFrame, table: str, replacing_task: int | None = None
    ) -> None:
        """Atomically append ``df`` exactly once, or raise without adding rows. Creates the table if it is missing.

        If ``replacing_task`` is set, that task's existing rows are deleted in the same transaction.

        Spark commits each partition separately and inserts duplicates if an executor is lost just after committing.
        Executors therefore write to a staging table, which is copied to the target only if its row count matches.
        """
        df = materialize(df)
        self._insert(df.limit(0), table)
        for _ in range(_ATTEMPTS):
            with self._staging_table(df) as staging_table:
                self._insert(df, staging_table)
                if self._take_over(staging_table, table, df.count(), replacing_task):
                    return
        raise RuntimeError(
            f"Rows for {table} were repeated in each of {_ATTEMPTS} attempts; nothing was added."
        )

    def _insert(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(
            **{**WRITE_DEFAULTS, **self.options}, dbtable=table
        ).save(mode="append")

    def _take_over(
        self,
        staging_table: str,
        table: str,
        expected_rows: int,
        replacing_task: int | None,
    ) -> bool:
        with self._transaction() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
            if not result_set.next() or result_set.getLong(1) != expected_rows:
                return False
            if replacing_task is not None:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                statement.executeUpdate(
                    f"DELETE FROM {table} WHERE {quote}task_id{quote} = {replacing_task:d}"
                )
            statement.executeUpdate(
                f"INSERT INTO {table} SELECT * FROM {staging_table}"
            )
            return True

    @contextmanager
    def _staging_table(self, template_df: DataFrame) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex[:20]}"
        self._insert(template_df.limit(0), name)
        try:
            yield name
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {name}")

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        credentials = self.options.get("user"), self.options.get("password")
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.options["url"], *credentials
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
