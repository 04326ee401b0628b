"""Ad hoc SQL for analysts: named views, helper functions, bound parameters and previews."""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gantrywatch import schemas
from gantrywatch.operators import cleaning, health, presence, roads, speed, tasks
from gantrywatch.sources.warehouse import Warehouse

# View builders by name: the input tables and commonly used intermediate results.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    **{table: partial(Warehouse.table, name=table) for table in schemas.SCHEMAS},
    "typed_passages": lambda warehouse: cleaning.normalize_passages(
        warehouse.passages()
    ),
    "area_passages": lambda warehouse: roads.enrich_area(
        warehouse.passages(), warehouse.areas()
    ),
    "road_flow": lambda warehouse: roads.road_flow(
        warehouse.passages(), warehouse.areas()
    ),
    "monitor_traffic": lambda warehouse: health.monitor_traffic(warehouse.passages()),
    "monitor_health": lambda warehouse: health.monitor_health(
        warehouse.passages(), warehouse.registry()
    ),
    "speed_profile": lambda warehouse: speed.speed_profile(warehouse.passages()),
    "presence_index": lambda warehouse: presence.presence_index(warehouse.passages()),
    "task_parameters": lambda warehouse: tasks.task_params(warehouse.tasks()),
}

# SQL UDFs are inlined into the query, so they add no overhead over built-in functions.
SQL_FUNCTIONS = {
    # Build a composite key; null if any part is null.
    "concat_string_string(head STRING, tail STRING, separator STRING)": "concat(head, separator, tail)",
    # Salt a key with a random prefix, as '<0..buckets-1>_key'.
    "random_prefix(key STRING, buckets INT)": "concat(floor(rand() * buckets), '_', key)",
    # Salt a key with the hash of another column, so the salt is deterministic across task retries.
    "hashed_prefix(key STRING, buckets INT, spread_by STRING)": "concat(pmod(xxhash64(spread_by), buckets), '_', key)",
    # Strip the salt prefix, preserving underscores within the key.
    "remove_random_prefix(salted STRING)": "substring(salted, instr(salted, '_') + 1)",
    # Format collect_list(struct(id, n)) as 'id=n|id=n', sorted by id. Expects one entry per id.
    "count_list(entries ARRAY<STRUCT<id: STRING, n: BIGINT>>)": (
        "array_join(transform(array_sort(entries), entry -> concat(entry.id, '=', entry.n)), '|')"
    ),
}

# Table function that explodes a count list into one row per entry; a missing count defaults to 1.
COUNT_ENTRIES_FUNCTION = r"""
count_entries(list STRING) RETURNS TABLE (id STRING, n BIGINT) RETURN
SELECT split_part(piece, '=', 1), coalesce(try_cast(split_part(piece, '=', 2) AS BIGINT), 1)
FROM explode(split(list, '[|]')) AS pieces(piece)
WHERE piece RLIKE r'\A[^=]+(=\d{1,18})?\z'
"""


def register_functions(spark: SparkSession) -> None:
    """Register the key and count list helpers as temporary SQL functions."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {COUNT_ENTRIES_FUNCTION}")


def register_views(warehouse: Warehouse, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Register some or all of ``VIEWS`` as temporary views. A view is computed only when it is queried."""
    for name in names:
        VIEWS[name](warehouse).createOrReplaceTempView(name)


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL over the views it references. ``:name`` markers are bound to ``parameters``, never interpolated."""
    register_functions(warehouse.spark)
    warehouse.enter_in_catalog()
    register_views(warehouse, VIEWS.keys() & re.findall(r"\w+", query.lower()))
    return warehouse.spark.sql(query, dict(parameters or {}))


def preview(df: DataFrame, limit: int = 20, keep_order: bool = False) -> None:
    """Print the first ``limit`` rows without truncation, sorted by all columns unless ``keep_order`` is set."""
    (df if keep_order else df.orderBy(*df.columns)).show(limit, truncate=False)
