"""Predefined queries over a warehouse directory.

Each query takes ``(spark, folder)`` and returns a DataFrame, using the default parameters of its
analysis. Queries never modify the warehouse: any output is written to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the
reference implementation in the DuckDB dialect, over the tables as views, and the tests compare the two.
"""

# The date range, monitor and expressway route used by the standard reports.
REPORT_DAYS = ("2024-03-09", "2024-03-15")
MAIN_MONITOR = "0001"
MAIN_ROUTE = ("0001", "0002", "0003", "0004", "0005")
