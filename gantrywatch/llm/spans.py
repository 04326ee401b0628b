"""Merge half-open ``[start, end)`` spans within documents, and remove them from the text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    parent_indices,
)
from gantrywatch.llm.tables import Corpus

_SPANS_DDL = "array<struct<start: long, end: long>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs_df = flagged_df.withColumn("run", F.count_if("opens").over(window))
    return (
        runs_df.groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def with_spans(corpus: Corpus, spans: DataFrame) -> DataFrame:
    """Join corpus rows to their sorted, disjoint byte ``spans``, adding ``n_bytes``, ``n_removed`` and ``n_spans``."""
    spans_by_key = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        F.count("*").alias("n_spans"),
    )
    joined_df = corpus.rows.join(spans_by_key, "key", "left").fillna(
        0, ["n_removed", "n_spans"]
    )
    return joined_df.withColumns(
        {
            "spans": F.coalesce("spans", F.array().cast(_SPANS_DDL)),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside its ``spans``."""
    return _strip_spans(whole_characters=False)


def remaining_text() -> Column:
    """Return the characters of ``text`` that do not overlap any span."""
    return _strip_spans(whole_characters=True).cast("string")


def remove_spans(corpus: Corpus, spans: DataFrame) -> DataFrame:
    """Remove spans from documents, preserving their schema and dropping documents whose text is fully covered.

    A character is removed if any of its bytes is in a span. ``n_chars``, if present, is updated where the text changes.
    """
    df = with_spans(corpus, spans).where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    has_spans = F.col("n_spans") > 0
    row_schema = df.schema["row"].dataType
    row = F.col("row")
    for name, value in {"text": F.col("rest"), "n_chars": F.length("rest")}.items():
        if name in row_schema.names:
            row = row.withField(
                name, F.when(has_spans, value).otherwise(F.col("row")[name])
            )
    return (
        df.withColumn("rest", remaining_text()).select(row.alias("row")).select("row.*")
    )


def _strip_spans(whole_characters: bool) -> Column:
    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        flat_spans, span_offsets = flatten_lists(spans)
        starts, ends = (
            flat_spans.field(name).to_numpy()
            + text_offsets[parent_indices(span_offsets)]
            for name in ("start", "end")
        )
        for _ in range(3 if whole_characters else 0):
            starts -= _is_continuation_byte(data, starts) & (
                starts > np.append(0, ends)[:-1]
            )
            ends += _is_continuation_byte(data, ends) & (
                ends < np.append(starts, len(data))[1:]
            )
        retained_slices = map(slice, [0, *ends.tolist()], [*starts.tolist(), len(data)])
        retained_bytes = np.concatenate(
            [data[byte_slice] for byte_slice in retained_slices]
        )
        return binary_column(
            retained_bytes, text_offsets - sizes_to_offsets(ends - starts)[span_offsets]
        )

    return strip_spans_udf("text", "spans")


def _is_continuation_byte(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return data.take(positions, mode="clip") & 0xC0 == 0x80
