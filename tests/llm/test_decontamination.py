import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gantrywatch.llm.decontamination import find_contamination
from gantrywatch.llm.positional_index import PositionalIndex
from gantrywatch.llm.tables import Corpus
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import frame, sort_rows, listed

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hit_positions, matched_items = set(), set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_items |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(matched_items), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_contamination_matches_brute_force(spark):
    question = prose("question", 20).split()
    quote = " ".join(question[:13])
    items = [
        (1, " ".join(question)),
        (1, quote),
        (10, quote),
        (2, "Short item"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "unnamed item"), (5, "la " * 13)]
    rows = [
        *[
            (1, f"{quote} {prose(1, 247)}"),
            (2, f"{quote} {prose(2, 248)}"),
            (3, " ".join(question[:12])),
        ],
        *[
            (4, " ".join(question[12:])),
            (5, ",\n".join(question)),
            (6, "a SHORT_item, an unnamed item"),
        ],
        *make_edge_case_rows(),
    ]
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    result = listed(result, "doc_id", "n_words", "n_hit", "items", "contaminated")
    assert result == sort_rows(brute_force(rows, items))
    assert [row[0] for row in result if row[-1]] == [1, 5, 6, 905]


def test_phrase_and_proximity_search_over_many_segments(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(30))))
        for n in range(40)
    ]
    phrases = ["a", "e a", "a a b", "a e a", "c b a d", "a z"]
    index = PositionalIndex.build(
        Corpus(documents(spark, rows)), str(tmp_path / "index"), segment_bytes=150
    )
    phrases_df = frame(spark, "phrase string", zip(phrases)).withColumn(
        "words", F.split("phrase", " ")
    )
    for slop, block_bytes in ((0, 50), (2, 1 << 20)):
        expected = [
            (phrase, doc_id, *match.span(1))
            for phrase in phrases
            for doc_id, text in rows
            for match in re.finditer(
                f"(?=({phrase.replace(' ', '.*?')}))", text.replace(" ", "")
            )
            if len(match[1]) <= len(phrase.split()) + slop
        ]
        assert listed(
            index.search(phrases_df, slop, block_bytes),
            "phrase",
            "doc_id",
            "start",
            "end",
        ) == sorted(expected)


def test_searches_500k_phrases_without_shuffle(spark, tmp_path, monkeypatch):
    rows = [
        (doc_id, " ".join(map(str, range(1000 * doc_id, 1000 * doc_id + 14))))
        for doc_id in range(600)
    ]
    index = PositionalIndex.build(
        Corpus(documents(spark, rows)), str(tmp_path / "index"), segment_bytes=5000
    )
    phrases_df = spark.range(500_000).selectExpr(
        "id AS phrase", "sequence(id, id + 12)::array<string> AS words"
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    expected = [
        (1000 * doc_id + start, doc_id, start)
        for doc_id in range(500)
        for start in (0, 1)
    ]
    assert listed(index.search(phrases_df), "phrase", "doc_id", "start") == expected
    assert len(plans) > 2 and not any("Exchange" in plan for plan in plans)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], [])],
    ids=["documents", "items"],
)
def test_empty_input_reports_no_contamination(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), frame(spark, ITEMS_SCHEMA, items)
    )
    assert listed(result_df, "doc_id", "n_hit", "contaminated") == [
        (1, 0, False)
    ] * len(rows)
