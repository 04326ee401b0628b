"""Pipe-delimited strings: records such as ``key=value|key=value`` and count lists such as ``id=3|id=5``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantrywatch.functions.columns import as_column


def count_list(item: Column | str, count: Column | str) -> Column:
    """Aggregate a group into ``item=count|...``, sorted by item. Expects one row per item."""
    entries = F.sort_array(
        F.collect_list(
            F.struct(as_column(item).alias("item"), as_column(count).alias("n"))
        )
    )
    return F.array_join(
        F.transform(entries, lambda entry: F.concat_ws("=", entry["item"], entry["n"])),
        "|",
    )


def with_field(record: Column | str, key: str, value: Column) -> Column:
    """Set the record's first entry for ``key`` to ``value``. A missing key is not added."""
    entries = F.split(record, r"\|")
    position = F.array_position(
        F.transform(entries, lambda entry: F.substring_index(entry, "=", 1)), key
    ).cast("int")
    updated_record = F.concat_ws(
        "|",
        F.slice(entries, 1, position - 1),
        F.concat(F.lit(f"{key}="), F.coalesce(value.cast("string"), F.lit(""))),
        F.slice(entries, position + 1, F.array_size(entries)),
    )
    return F.when(position > 0, updated_record).otherwise(as_column(record))
