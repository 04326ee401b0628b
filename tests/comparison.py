"""Helpers for comparing a DataFrame with a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gantrywatch.schemas import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to Arrow, casting timestamps to timezone-naive UTC to match DuckDB."""
    table = df.toArrow()
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> int:
    """Assert that ``df`` has the same schema and rows as the SQL result, and return the row count.

    Row order is ignored and doubles are rounded to nine decimal places.
    """
    with connect(data_dir) as connection:
        connection.register("actual", to_arrow(df))
        connection.sql(f"CREATE TABLE expected AS {statement}")
        actual = _get_column_types(connection, "actual")
        expected = _get_column_types(connection, "expected")
        assert actual == expected, f"columns {actual} instead of {expected}"

        columns = ", ".join(
            f'round("{name}", 9)' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in expected
        )
        diff_query = f"SELECT {columns} FROM {{}} EXCEPT ALL SELECT {columns} FROM {{}} ORDER BY ALL"
        extra = connection.sql(diff_query.format("actual", "expected")).fetchall()
        missing = connection.sql(diff_query.format("expected", "actual")).fetchall()
        assert (
            not extra + missing
        ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
        return len(connection.table("expected"))


def fetch(data_dir: str | Path, statement: str, **results: DataFrame) -> list[tuple]:
    """Run SQL over the tables in ``data_dir`` and the named DataFrames in ``results``."""
    with connect(data_dir) as connection:
        for name, df in results.items():
            connection.register(name, to_arrow(df))
        return connection.sql(statement).fetchall()


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: str
) -> list[tuple[str, str]]:
    return [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]
