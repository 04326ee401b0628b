"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.llm.positional_index import PositionalIndex
from gantrywatch.llm.spans import merge_spans
from gantrywatch.llm.tables import Corpus, Workspace, stored, text_or_empty
from gantrywatch.llm.texts import ALPHANUMERIC_SPLITTER
from gantrywatch.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
HIT_PERCENT = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items`` and a ``contaminated`` flag for each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each item is split into n-grams of ``window`` words; a
    shorter item forms a single n-gram. A document word is a hit if it falls within an n-gram match, which may include
    up to ``slop`` extra words. ``spans`` holds the runs of consecutive hits, and ``items`` the sorted ids of the
    matched items. A document is contaminated if it has any hits and they make up at least ``hit_percent`` percent of
    its words (inclusive).

    In both inputs, null and empty texts have no words and long texts are not truncated. Items with a null id produce
    hits but are omitted from ``items``, and duplicate items are listed once. Each document row is scored independently,
    even if its id is null or duplicated. Other columns are ignored. Empty ``docs`` produces no rows, and an empty
    ``benchmark`` produces no hits.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex.build(Corpus(docs), workspace.new_path())
        return find_contamination_in_index(
            index, benchmark, window, hit_percent, slop
        ).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, returning the rest unchanged with the input schema."""
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        scored_docs = _judged(
            workspace,
            PositionalIndex.build(corpus, workspace.new_path()),
            benchmark,
            window,
            hit_percent,
            slop,
        )
        return corpus.without(
            broadcast_if_small(scored_docs.where("contaminated").select("key"))
        )


def find_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Like ``find_contamination``, but use a prebuilt index that is reusable across benchmarks, and include ``key``."""
    with Workspace(benchmark.sparkSession) as workspace:
        return stored(
            _judged(workspace, index, benchmark, window, hit_percent, slop),
            "contamination",
        )


def _judged(
    workspace: Workspace,
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int,
    hit_percent: int,
    slop: int,
) -> DataFrame:
    ngrams = workspace.store(_windows(benchmark, window))
    phrases = workspace.store(
        ngrams.select("text")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    matches = index.search(
        phrases.select("phrase", F.split("text", " ").alias("words")), slop
    )

    hits = merge_spans(matches.select("key", "start", "end")).groupBy("key")
    hits = hits.agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    item_matches = (
        matches.select("key", "phrase")
        .distinct()
        .join(ngrams.join(phrases, "text").drop("text"), "phrase")
    )
    items_by_doc = item_matches.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    doc_stats = (
        index.documents()
        .join(hits, "key", "left")
        .join(items_by_doc, "key", "left")
        .fillna(0, ["n_hit"])
    )
    doc_stats = doc_stats.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "items")}
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= hit_percent * F.col("n_words")
    )
    return doc_stats.withColumn("contaminated", is_contaminated)


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct ``item_id`` and word n-gram, with the n-gram as space-separated ``text``."""
    items = benchmark.select(
        "item_id", ALPHANUMERIC_SPLITTER.column(text_or_empty()).alias("words")
    ).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return items.select("item_id", F.explode(ngrams).alias("text")).distinct()
