"""Validation and deduplication of late and corrected passages that stations upload as text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.functions.lines import apply_validation_checks
from gantrywatch.functions.text import is_present
from gantrywatch.schemas import PASSAGE_FIELDS

# The natural key of a passage. All other fields may be corrected.
IDENTITY_COLUMNS = ("monitor_id", "camera_id", "car", "action_time")


def validate_identity(lines: DataFrame) -> DataFrame:
    """Reject parsed lines with an empty key field, using the field name as the rejection reason."""
    return apply_validation_checks(
        lines, **{field: is_present(field) for field in IDENTITY_COLUMNS}
    )


def get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return the latest version of each passage, as determined by ``file_name`` and then ``position``."""
    non_key_fields = [
        field for field in PASSAGE_FIELDS if field not in IDENTITY_COLUMNS
    ]
    latest = lines.groupBy(*IDENTITY_COLUMNS).agg(
        F.max(F.struct("file_name", "position", *non_key_fields)).alias("last")
    )
    return latest.select(*IDENTITY_COLUMNS, "last.*").select(*PASSAGE_FIELDS)
