"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import atexit
import itertools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.sources.files import StagingFolder

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Local sessions fall back to a temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SCRATCH_DIR_SETTING} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="gantrywatch-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory. Use this for results that are read more than once."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` for iterative state. Its tables are deleted when the ``with`` block exits.

    A checkpoint inherits Spark's size estimate, and joins multiply estimates. With iterative self-joins, the estimate's
    digit count grows exponentially until query planning hangs. A table written to disk reports its actual size.
    """
    staging = StagingFolder(spark, get_scratch_dir(spark).rstrip("/"))
    table_ids = itertools.count()
    try:
        yield lambda df: written(df, f"{staging.path}/{next(table_ids)}")
    finally:
        staging.discard()


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
