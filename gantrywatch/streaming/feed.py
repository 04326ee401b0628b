"""Read and validate the live feed as a stream of messages: ``message_id``, ``arrived_at`` and one passage ``line``."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.functions.lines import apply_validation_checks, split_lines
from gantrywatch.functions.measures import parse_speed
from gantrywatch.functions.text import is_present
from gantrywatch.functions.times import parse_time
from gantrywatch.operators.cleaning import LATE_AFTER_SECONDS
from gantrywatch.operators.joins import broadcast_if_small
from gantrywatch.schemas import FEED, SCHEMAS

# A Kafka message id packs the topic index, the partition and the offset into 7, 12 and 44 bits.
_PARTITION_BITS = 12
_OFFSET_BITS = 44

# Columns that identify a text line's input split; dropped once the line has a message id.
_SPLIT_KEYS = ["file", "split_start"]


def open_feed(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Open a streaming source. ``options`` are passed to the reader, e.g. ``maxFilesPerTrigger`` or ``startingOffsets``.

    * ``kafka://host:port,host:port/topic,topic`` subscribes to topics, and requires the Spark Kafka connector;
    * ``lines:PATH`` watches a directory for text files of passage lines, whose ids ``with_message_ids`` assigns;
    * any other path is a Parquet file of messages, or a directory to watch for such files.
    """
    reader = spark.readStream.options(**options)
    if source.startswith("kafka://"):
        brokers, _, topics = source.removeprefix("kafka://").partition("/")
        records = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topics)
            .load()
        )
        return parse_kafka_records(records, topics.split(","))
    if source.startswith("lines:"):
        return _lines_to_messages(
            reader.text(source.removeprefix("lines:"), lineSep="\n")
        )
    # The file source accepts a directory or a glob, but not a single file. This glob matches a file or a directory.
    return reader.schema(SCHEMAS[FEED]).parquet(re.sub(r"(\w)/*\Z", r"[\1]", source))


def parse_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka records to messages, ignoring the record key."""
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    message_id = F.shiftleft(
        F.shiftleft(topic_index, _PARTITION_BITS) + F.col("partition"), _OFFSET_BITS
    ) + F.col("offset")
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("line"),
    )


def with_message_ids(batch_df: DataFrame) -> DataFrame:
    """Add ``message_id`` to a complete micro-batch from any source, unless it is already present.

    A text line's id is a hash of the file path plus the line number. Ids increase within a file and are
    deterministic regardless of how it is split. A split's starting line number is unknown, so the lines
    in each split are counted first; only these counts are shuffled.
    """
    if "message_id" in batch_df.columns:
        return batch_df
    lines = batch_df.withColumn("row", F.monotonically_increasing_id())
    splits = lines.groupBy(_SPLIT_KEYS).agg(
        F.min("row").alias("first_row"), F.count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - F.col("lines")
    first_id = F.shiftrightunsigned(F.xxhash64("file"), 2) + line_offset
    split_offsets = broadcast_if_small(
        splits.select(*_SPLIT_KEYS, "first_row", first_id.alias("first_id"))
    )
    message_id = F.col("first_id") + (F.col("row") - F.col("first_row"))
    return lines.join(split_offsets, _SPLIT_KEYS).select(
        message_id.alias("message_id"), "arrived_at", "line"
    )


def validate_fields(messages: DataFrame, *required: str) -> DataFrame:
    """Split each line into the passage fields, and reject it if it is malformed or a required field is empty."""
    return apply_validation_checks(
        split_lines(messages), **{field: is_present(field) for field in required}
    )


def validate_event_time(messages: DataFrame, *required: str) -> DataFrame:
    """Apply ``validate_fields``, require a valid ``action_time``, and parse it into ``second`` and ``passed_at``."""
    parsed = with_columns_no_pushdown(
        validate_fields(messages, *required), second=parse_time("action_time")
    )
    validated = apply_validation_checks(parsed, action_time=F.col("second").isNotNull())
    return validated.withColumn("passed_at", F.timestamp_seconds("second"))


def validate_timeliness(messages: DataFrame, *required: str) -> DataFrame:
    """Apply ``validate_event_time``, and reject messages whose event and arrival times differ by over two minutes.

    Such a message either comes from a station with clock skew or is too stale to reflect current traffic.
    """
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("passed_at")
    return apply_validation_checks(
        validate_event_time(messages, *required),
        untimely=F.abs(delay_micros) <= LATE_AFTER_SECONDS * 1_000_000,
    )


def validate_speed(messages: DataFrame) -> DataFrame:
    """Parse ``speed`` as a number in messages already split into fields, and reject those without a valid value."""
    return apply_validation_checks(
        with_columns_no_pushdown(messages, speed=parse_speed("speed")),
        speed=F.col("speed").isNotNull(),
    )


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert text lines to messages, using the file modification time as the arrival time."""
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
