from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gantrywatch.llm.suffix_array import adjacent_lcp_lengths, build_suffix_array
from gantrywatch.llm.suffix_dedup import (
    drop_duplicate_substrings,
    find_duplicate_substrings,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = True
        n_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        yield doc_id, len(text), int(duplicate_mask.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 97, 255]), max_size=60).map(bytes),
    st.sampled_from([1, 3, 64]),
)
def test_suffix_array_is_sorted_and_lcp_lengths_are_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert adjacent_lcp_lengths(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "shard_bytes", [256 << 10, 125], ids=["usual shards", "crowded anchors"]
)
def test_duplicate_substrings_match_brute_force(spark, shard_bytes):
    ascii_text = prose("plain", 200).encode("ascii", "ignore").decode()
    rows = [
        *[
            (1, f"A{ascii_text[:200]}B"),
            (2, f"C{ascii_text[:200]}D"),
            (3, f"E{ascii_text[300:499]}F"),
            (4, f"G{ascii_text[300:499]}H"),
        ],
        *[(5, ascii_text[600:700]), (6, ascii_text[700:850]), (7, ascii_text[600:850])],
        *[
            (8, "x" * 200),
            (9, "y" * 201),
            (10, f"{prose(1, 50)} | {prose(2, 9)} | {prose(1, 50)}"),
        ],
        *(
            (
                100 + n,
                f"{prose(100 + n, 40)} {prose('boilerplate', 20 + n)} {prose(200 + n, 40)}",
            )
            for n in range(40)
        ),
        *make_edge_case_rows(),
    ]
    actual = listed(
        find_duplicate_substrings(documents(spark, rows), shard_bytes=shard_bytes).drop(
            "spans"
        )
    )
    assert actual == sort_rows(brute_force(rows, 200))
    assert [row[2] for row in actual if row[0] in range(1, 10)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
        0,
        201,
    ]


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    # 'é' and 'è' share their first UTF-8 byte, so that byte is part of the duplicate substring.
    shared_text = prose("shared", 60)
    rows = [
        (1, f"A{shared_text}é1"),
        (2, f"B{shared_text}è2"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(-1).cast("long"))
    deduplicated_df = drop_duplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (None, "short", -1),
        (1, "A1", 2),
        (2, "B2", 2),
        (4, None, -1),
        (5, "", -1),
    ]
    assert listed(deduplicated_df, "doc_id", "text", "n_chars", "spans") == [
        (*row, "given") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert not find_duplicate_substrings(documents(spark, [])).collect()
