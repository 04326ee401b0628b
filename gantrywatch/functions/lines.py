"""Parse and format lines of passage and registry files: tab-separated fields without quoting or escaping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.schemas import PASSAGE_FIELDS

WRONG_FIELD_COUNT = "fields"


def split_lines(
    lines_df: DataFrame, fields: Sequence[str] = PASSAGE_FIELDS
) -> DataFrame:
    """Split each ``line`` into one column per field and add a ``reject_reason``.

    Null lines and lines with the wrong field count get the reason 'fields' and null field values.
    """
    is_well_formed = f"array_size(_values) = {len(fields)}"
    columns = {
        field: F.expr(f"CASE WHEN {is_well_formed} THEN get(_values, {index}) END")
        for index, field in enumerate(fields)
    }
    reason = F.expr(
        f"CASE WHEN {is_well_formed} THEN NULL ELSE '{WRONG_FIELD_COUNT}' END"
    )
    split_df = with_columns_no_pushdown(lines_df, _values=F.split("line", "\t"))
    return split_df.withColumns({**columns, "reject_reason": reason}).drop("_values")


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping that column."""
    return rows.where(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reject_reason``."""
    return rows.where(F.col("reject_reason").isNotNull())


def apply_validation_checks(rows: DataFrame, **checks: Column) -> DataFrame:
    """Set ``reject_reason`` to the name of the first failed check, preserving any existing reason."""
    existing_reason = ["reject_reason"] if "reject_reason" in rows.columns else []
    failure_reasons = (
        F.when(is_valid, F.lit(None)).otherwise(reason)
        for reason, is_valid in checks.items()
    )
    return rows.withColumn(
        "reject_reason", F.coalesce(*existing_reason, *failure_reasons)
    )


def parse_passage_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into passage records, dropping malformed lines."""
    return filter_accepted(split_lines(lines_df)).select(*PASSAGE_FIELDS)


def to_line(fields: Sequence[str]) -> Column:
    """Serialize fields as a TSV line. Nulls become empty fields; embedded tabs and line breaks become spaces."""
    values = (F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields)
    line = F.concat_ws("\t", *(_replace_with_space(value, "\t") for value in values))
    return _replace_with_space(_replace_with_space(line, "\r"), "\n")


def _replace_with_space(text: Column, character: str) -> Column:
    return F.replace(text, F.lit(character), F.lit(" "))
