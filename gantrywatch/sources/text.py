"""Read and write headerless UTF-8 text files with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.functions.lines import split_lines, to_line
from gantrywatch.schemas import PASSAGE_FIELDS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` under ``path``, with its ``file_name`` and a ``position`` that sorts in file order.

    Large files are read in parallel splits. A file may also arrive as a ``file_name=NAME``
    directory of part files, ordered by name. Only a line feed terminates a line.
    """
    lines = spark.read.schema("line string").text(path, lineSep="\n")
    if "file_name" in lines.columns:
        lines = spark.read.schema("line string, file_name string").text(
            path, lineSep="\n"
        )
    else:
        lines = lines.withColumn("file_name", F.col("_metadata.file_name"))
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("in_split"),
    )
    return lines.select("file_name", position.alias("position"), "line")


def read_tsv(
    spark: SparkSession, path: str, fields: Sequence[str] = PASSAGE_FIELDS
) -> DataFrame:
    """Like ``read_lines``, but also parse ``fields`` as string columns. Malformed lines get a ``reject_reason``."""
    return split_lines(read_lines(spark, path), fields)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated lines, overwriting the directory at ``path``."""
    df.select(to_line(df.columns)).write.mode("overwrite").text(path, lineSep="\n")
