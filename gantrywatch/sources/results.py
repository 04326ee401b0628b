"""Result tables shared across tasks, with each row tagged by its task id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.sources.database import Database
from gantrywatch.sources.partitioned import PartitionedTable


@dataclass(frozen=True)
class ResultStore:
    """A directory of Parquet tables partitioned by ``task_id``.

    If ``database`` is set, each result is also copied to the database table of the same name.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None

    def path(self, name: str) -> str:
        """Return the path of a result table."""
        return f"{self.folder}/{name}"

    def write(self, name: str, task_id: int, df: DataFrame) -> PartitionedTable:
        """Overwrite the task's partition with ``df``, leaving other tasks unchanged. Raises if the write fails."""
        tagged_df = df.withColumn("task_id", F.lit(task_id).cast("long"))
        table = PartitionedTable(
            self.spark,
            self.path(name),
            tagged_df.schema.toNullable().toDDL(),
            "task_id",
        )
        table.replace([task_id], tagged_df)
        if self.database:
            self.database.append(
                table.read([task_id]).select("task_id", *df.columns),
                name,
                replacing_task=task_id,
            )
        return table
