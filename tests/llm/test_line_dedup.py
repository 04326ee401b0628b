"""Test line deduplication against a brute-force reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gantrywatch.llm import line_dedup
from gantrywatch.llm.line_dedup import dedup_lines
from gantrywatch.llm.tables import Workspace
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed

NOTICE = "Subscribe to our newsletter"


def brute_force(
    rows: list[tuple[int, str | None]], min_length: int = 20, min_documents: int = 3
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_length and len(ids) >= min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def run_line_dedup(spark, rows, **settings) -> list[tuple]:
    return listed(
        dedup_lines(documents(spark, rows), **settings),
        "doc_id",
        "n_lines",
        "n_dropped",
        "text",
    )


def test_document_with_largest_id_keeps_all_copies_of_duplicate_line(spark):
    short_line = "路" * 19
    min_length_line = "路" * 20
    two_doc_line = "only two documents have this line"
    rows = [
        (
            1,
            f"{NOTICE}\nown\n{short_line}\n{min_length_line}\n{two_doc_line}\n{two_doc_line}\n",
        ),
        (
            2,
            f" \t{NOTICE.upper()}\x0b\x0c\r\n{short_line}\n{min_length_line}\n{two_doc_line}\n {NOTICE}",
        ),
        (3, f"{NOTICE}\n{short_line}\n{min_length_line}\n{NOTICE}"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, 7, 2, f"own\n{short_line}\n{two_doc_line}\n{two_doc_line}\n"),
        (2, 5, 2, f"{short_line}\n{two_doc_line}\n {NOTICE}"),
        (3, 4, 0, rows[2][1]),
    ]


def test_case_folding_is_ascii_only(spark):
    rows = [
        (1, f"É {NOTICE}"),
        (2, f"é {NOTICE}"),
        (3, f"é {NOTICE.upper()}"),
        (4, f"é {NOTICE.lower()}"),
    ]
    assert [row[2] for row in run_line_dedup(spark, rows)] == [0, 1, 1, 0]


@pytest.mark.parametrize(
    "settings", [{}, {"min_length": 0, "min_documents": 2}, {"min_documents": 40}]
)
def test_matches_brute_force_with_skewed_line_frequencies(strained_spark, settings):
    rng = random.Random(5)
    pool = [prose(seed, rng.randint(0, 6)) for seed in range(3000)]
    weights = [1 / rank for rank in range(1, len(pool) + 1)]
    rows = [
        (3 * n - 99, "\n".join(rng.choices(pool, weights, k=rng.choice([1, 9, 200]))))
        for n in range(150)
    ]
    assert run_line_dedup(strained_spark, rows, **settings) == brute_force(
        rows, **settings
    )


def test_keep_bitmap_run_length_encodes_all_ones_words(spark):
    lines = [
        NOTICE if position in (0, 63, 64, 700) else str(position)
        for position in range(100_000)
    ]
    rows = [(1, "\n".join(lines)), (2, NOTICE), (3, NOTICE)]
    expected_runs = [
        {"full": 0, "word": 2**63 - 2},
        {"full": 0, "word": -2},
        {"full": 8, "word": ~(1 << 60)},
    ]
    deduped_df = dedup_lines(documents(spark, rows))
    assert listed(deduped_df, "doc_id", "keep") == [
        (1, expected_runs),
        (2, [{"full": 0, "word": -2}]),
        (3, []),
    ]
    assert listed(deduped_df, "doc_id", "n_lines", "n_dropped", "text") == brute_force(
        rows
    )


def test_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (5, NOTICE), (5, NOTICE), (None, f"{NOTICE}\nlast")]
    unchanged = [
        (doc_id, (text or "").count("\n") + 1, 0, text or "")
        for doc_id, text in rows
        if doc_id != 5
    ]
    assert run_line_dedup(spark, rows) == sort_rows(
        [*unchanged, (5, 1, 1, ""), (5, 1, 1, "")]
    )
    assert run_line_dedup(spark, [(5, NOTICE)] * 3) == [
        (5, 1, 0, NOTICE),
        (5, 1, 1, ""),
        (5, 1, 1, ""),
    ]
    assert run_line_dedup(spark, []) == []


def test_hot_key_is_spread_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts_df = session.range(4000).select(
        F.col("id").alias("key"), F.lit(NOTICE).alias("text")
    )
    with Workspace(session) as workspace:
        duplicates_df = line_dedup._find_duplicate_lines(
            line_dedup._hash_lines(texts_df, 20), 3, workspace
        )
        partition_sizes = Counter(
            listed(duplicates_df.select(F.spark_partition_id()))
        ).values()
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1000


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan(rows) -> None:
        plans.append(rows._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: record_plan(self._df) or write_parquet(self, path),
    )
    record_plan(dedup_lines(documents(spark, [(1, NOTICE), (2, NOTICE)])))
    assert any("rangepartitioning(high" in plan for plan in plans)
    assert not [
        plan
        for plan in plans
        if "Python" in plan or "InArrow" in plan or "InPandas" in plan
    ]
