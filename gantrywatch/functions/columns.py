"""Helpers for working with columns of any type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so expensive expressions are evaluated once.

    Spark pushes a filter below a projection by inlining the projected expression, so every reference to a parsed
    value would parse it again. Filters on generator output are not pushed down, so this explodes a one-element array.
    """
    exploded = F.explode(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return (
        df.withColumn("_once", exploded)
        .withColumns({name: F.col("_once")[name] for name in columns})
        .drop("_once")
    )
