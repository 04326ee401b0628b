"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output is
materialized as Parquet in shared storage and read back as the next stage's ``docs``. All stages but the last
preserve the input columns, whatever their names. Empty input produces empty output, texts are never truncated,
and rows with null or duplicate ids are treated as ordinary documents.

Run it with ``spark-submit --py-files gantrywatch.zip corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gantrywatch.llm.decontamination import drop_contaminated
from gantrywatch.llm.jaccard_join import drop_near_duplicates
from gantrywatch.llm.language_id import filter_by_language
from gantrywatch.llm.packing import pack_pieces
from gantrywatch.llm.queries import (
    train_language_model,
    read_table,
    build_training_pieces,
)
from gantrywatch.llm.suffix_dedup import drop_duplicate_substrings
from gantrywatch.llm.tables import Workspace, stored
from gantrywatch.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a probability of at least 0.5 of being in one of the languages labelled in ``docs``.

    Null texts, empty texts and texts without letters are dropped. A null label only excludes a row from training;
    if there are no labels, all texts with letters are kept. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, from each cluster of exact and near duplicates.

    Null ids sort last. Null texts and texts without words never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of duplicated substrings of at least 200 bytes, and update ``n_chars``.

    No occurrence is retained, so no tie-breaking is needed. Documents left without text, such as long duplicate rows,
    are dropped. Null and empty texts pass through unchanged.
    """
    return drop_duplicate_substrings(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from ``benchmark``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence of at most 4,096 tokens.

    A null or empty text becomes a single end-of-text token, duplicate rows are packed separately, and other columns
    are dropped. Pieces of equal length are ordered deterministically by their ids.
    """
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_quotes),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each intermediate table is deleted once the next is written."""
    *filter_stages, (last_stage_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.advance(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_stage_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
