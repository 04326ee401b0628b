"""Remove lines shared by many documents, such as menus and notices, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes. These are range-partitioned and sorted by hash, document and position, so that
the first occurrence of each line is processed before its duplicates. The result is joined back to each document as a
compressed bitmap of the lines to keep.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gantrywatch.functions.columns import with_columns_no_pushdown
from gantrywatch.llm.tables import Corpus, Workspace, stored

_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64
_KEEP_ALL = -1

# A line that would fill over 1/N of a range partition is hot and gets salted, so there are at most N per partition.
_HOT_LINES_PER_RANGE = 8


def dedup_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_dropped``, deduplicated ``text`` and ``keep`` bitmap.

    Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters. A line of at
    least ``min_length`` characters that appears in at least ``min_documents`` documents is kept only in the one
    with the largest id, which retains all of its occurrences.

    A null or empty text is one empty line, and long texts are never truncated. Duplicate rows count as separate
    documents, one of which keeps the line. A null id sorts as the largest, and ties between ids are broken by a hash
    of the text. Other columns are dropped, and empty input returns an empty result.
    """
    corpus = Corpus(docs)
    bitmaps = keep_bitmaps(corpus.texts, min_length, min_documents)
    joined_df = corpus.rows.select("key", "doc_id", "text").join(
        bitmaps.hint("shuffle_hash"), "key", "left"
    )
    return apply_bitmaps(
        joined_df.withColumn("keep", F.coalesce("keep", F.array()))
    ).drop("key")


def keep_bitmaps(
    texts: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Given rows of unique ``key`` and ``text``, return a ``keep`` bitmap for each ``key`` with lines to drop.

    Bit ``i`` is set if line ``i`` is kept. Bitmaps are run-length encoded in 64-bit words: each entry holds the number
    of all-ones words skipped (``full``) and the ``word`` that follows them. All lines after the last entry are kept.
    """
    with Workspace(texts.sparkSession) as workspace:
        duplicates = _find_duplicate_lines(
            workspace.store(_hash_lines(texts, min_length)), min_documents, workspace
        )
        return stored(_build_keep_bitmaps(duplicates), "keep-bitmaps")


def apply_bitmaps(docs: DataFrame) -> DataFrame:
    """Filter each ``text`` to the lines set in its ``keep`` bitmap, and add ``n_lines`` and ``n_dropped``."""
    words = F.flatten(
        F.transform(
            "keep",
            lambda run: F.array_append(
                F.array_repeat(_keep_all_marker(), run["full"]), run["word"]
            ),
        )
    )

    def is_kept(_: Column, position: Column) -> Column:
        word = F.coalesce(
            F.get("_words", (position / _WORD_BITS).cast("int")), _keep_all_marker()
        )
        return F.bit_get(word, position % _WORD_BITS) == 1

    split_df = with_columns_no_pushdown(
        docs, _words=words, _lines=F.split("text", "\n")
    )
    filtered_df = with_columns_no_pushdown(split_df, _kept=F.filter("_lines", is_kept))
    n_lines = F.size("_lines").cast("long")
    output_columns = {
        "n_lines": n_lines,
        "n_dropped": n_lines - F.size("_kept"),
        "text": F.array_join("_kept", "\n"),
    }
    return filtered_df.withColumns(output_columns).drop("_words", "_lines", "_kept")


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_df = with_columns_no_pushdown(
        lines, line=F.btrim("line", F.lit(string.whitespace))
    )
    eligible_df = with_columns_no_pushdown(
        trimmed_df, characters=F.length("line")
    ).where(F.col("characters") >= min_length)
    # ``lower`` is much faster than ``translate``, but also changes non-ASCII letters.
    lowercased = F.when(
        F.col("characters") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    hashes = (F.xxhash64(F.lit(name), "line").alias(name) for name in _HASH_COLUMNS)
    return eligible_df.withColumn("line", lowercased).select(*hashes, "key", "position")


def _find_duplicate_lines(
    lines: DataFrame, min_documents: int, workspace: Workspace
) -> DataFrame:
    """Return the ``key`` and ``position`` of the lines to drop.

    Hot lines are salted by document key to avoid skew, so their first key and document count come from a broadcast join.
    """
    hot_lines = workspace.store(_find_hot_lines(lines))
    joined_df = lines.join(F.broadcast(hot_lines), _HASH_COLUMNS, "left")
    salted_df = joined_df.withColumn(
        "cut", F.when(F.col("first_key").isNotNull(), F.col("key"))
    )
    line_window = Window.partitionBy(*_HASH_COLUMNS, "cut")
    ordered_window = line_window.orderBy(F.desc("key"), "position")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        salted_df.repartitionByRange(*_HASH_COLUMNS, "cut")
        .withColumn(
            "first_key", F.coalesce("first_key", F.first("key").over(running_window))
        )
        .withColumn(
            "document_no", F.dense_rank().over(line_window.orderBy(F.desc("key")))
        )
        .withColumn(
            "documents", F.coalesce("documents", F.max("document_no").over(full_window))
        )
        .where(
            (F.col("key") != F.col("first_key")) & (F.col("documents") >= min_documents)
        )
        .select("key", "position")
    )


def _find_hot_lines(lines: DataFrame) -> DataFrame:
    """Return the few lines that would skew their partition, with their ``first_key`` and ``documents`` count."""
    max_hot_lines = _HOT_LINES_PER_RANGE * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes = (
        lines.groupBy(_HASH_COLUMNS)
        .count()
        .where(F.col("count") > max(lines.count() // max_hot_lines, 1))
    )
    occurrences = lines.join(F.broadcast(hot_hashes), _HASH_COLUMNS, "left_semi")
    return occurrences.groupBy(_HASH_COLUMNS).agg(
        F.max("key").alias("first_key"), F.count_distinct("key").alias("documents")
    )


def _build_keep_bitmaps(duplicates: DataFrame) -> DataFrame:
    drop_mask = F.bit_or(F.expr(f"shiftleft(1L, position % {_WORD_BITS})"))
    word_index = (F.col("position") / _WORD_BITS).cast("int").alias("place")
    words_df = duplicates.groupBy("key", word_index).agg(
        F.bitwise_not(drop_mask).alias("word")
    )
    collected_df = words_df.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words")
    )

    def encode_run(entry: Column, index: Column) -> Column:
        previous_word_index = F.coalesce(F.get("words", index - 1)["place"], F.lit(-1))
        return F.struct(
            (entry["place"] - previous_word_index - 1).alias("full"),
            entry["word"].alias("word"),
        )

    return collected_df.select("key", F.transform("words", encode_run).alias("keep"))


def _keep_all_marker() -> Column:
    return F.lit(_KEEP_ALL).cast("long")
