"""Column expressions for string fields. Values are never trimmed, case-folded or normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gantrywatch.functions.columns import as_column


def is_present(text: Column | str) -> Column:
    """Return whether the string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return F.when(text != "", text)


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad a string with zeros. Unlike ``lpad``, this never truncates a longer id."""
    text = as_column(text)
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def parse_count(text: Column | str) -> Column:
    """Parse one to nine ASCII digits as an integer; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int"))


def pieces(text: Column | str, separator: str) -> Column:
    """Split a delimited string into non-empty items, preserving order and duplicates. Null input returns null."""
    return F.array_remove(F.split(text, rf"\{separator}"), "")


def concat_sorted_distinct(text: Column | str, separator: str = ",") -> Column:
    """Aggregate a group's distinct non-null values into a sorted, delimited string, or '' if there are none."""
    return F.array_join(F.sort_array(F.collect_set(text)), separator)
