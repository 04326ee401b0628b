"""Small synthetic test corpora, including intentionally malformed texts."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.llm.texts import TextBlock, iter_text_blocks
from tests.rows import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "start",
    "end",
    "spans",
    "score",
    "count",
    "length",
    "rank",
    "digest",
    "n_words",
    "given",
)


def prose(seed: int | str, words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra té vü do pi an or es ul".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and extreme IDs, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "12 !? 34"),
        (904, prose("long", 60_000)),
        (905, "la " * 40_000),
        (906, "路口" * 3000),
        (None, prose("no id", 70)),
        (None, None),
        (907, prose("twice", 70)),
        (907, prose("twice", 70)),
        (907, prose("same id", 70)),
        (-(2**63), prose("smallest id", 70)),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        frame(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("given")))
        .coalesce(3)
    )


def make_text_block(*texts: str) -> TextBlock:
    """Pack the texts into a single ``TextBlock``."""
    return next(
        iter_text_blocks(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], 1 << 30
        )
    )
