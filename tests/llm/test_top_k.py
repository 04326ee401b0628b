import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gantrywatch.llm.top_k import quantize, top_k
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.rows import listed


def table(spark, rows, name="vector", element_type=pa.int64()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    values = pa.array([row[1] for row in rows], pa.list_(element_type))
    vectors_df = spark.createDataFrame(pa.table({"vec_id": ids, name: values}))
    return vectors_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("given")))


def brute_force(rows, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector) and None not in vector
    ]
    for query_id, query in (row for row in valid_rows if row[0] % 20 == 0):
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in valid_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_results_match_brute_force_across_tiles_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(4)] if n % 3 else [1, 1, 0, 2])
        for n in range(-40, 160)
    ]
    rows += [(200, [0] * 4), (220, [2]), (240, []), (260, None), (280, [1, None])]
    rows += [(None, [9] * 4), *[(300, [3] * 4)] * 2]
    vectors_df = table(spark, rows)
    result_df = top_k(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, k=7, bins=6, block_values=48
    )
    assert listed(result_df) == sorted(brute_force(rows, 7))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1])],
        [(0, [2**29, 1]), (1, [2**29, 2]), (2, [2**29, 3]), (3, [-(2**29), 0])],
    ],
    ids=["no rows", "no candidate", "few and beyond doubles"],
)
def test_fewer_than_k_candidates(spark, rows):
    vectors_df = table(spark, rows)
    assert listed(
        top_k(vectors_df.where("vec_id = 0"), vectors_df, k=20, bins=1 << 20)
    ) == list(brute_force(rows, 20))


def test_raises_when_scores_could_overflow(spark):
    vectors_df = table(spark, [(0, [2**31]), (1, [2**31])])
    with pytest.raises(PythonException, match="scale the vectors down"):
        top_k(vectors_df.where("vec_id = 0"), vectors_df, k=1).collect()


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.01]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [1.0, float("-inf")]),
    ]
    assert listed(quantize(table(spark, rows, "embedding", pa.float32()), 64)) == [
        (1, [32, -1])
    ]
