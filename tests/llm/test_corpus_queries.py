"""Tests for the predefined corpus queries, run against the sample data."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from gantrywatch.llm import queries
from tests.llm import test_chunk_dedup, test_suffix_dedup, test_token_alignment
from tests.llm.test_decontamination import split_words
from tests.llm.test_token_output import BYTES, WORDS, encode_token_ids
from tests.rows import listed

STATEMENTS = [
    name for name in vars(queries) if name.endswith("_SQL") and not name.startswith("_")
]


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def texts(small_data):
    return read(small_data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name", [name.removesuffix("_SQL").lower() for name in STATEMENTS]
)
def test_query_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{small_data}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, small_data)
        assert result_df.columns == expected.columns and listed(result_df) == sorted(
            expected.fetchall()
        )


def test_main_text_matches_article_element(spark, small_data):
    expected = []
    for page_id, url, page in read(small_data, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert listed(queries.page_main_texts(spark, small_data)) == expected


def test_repeated_passages(spark, small_data, texts):
    expected = [
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest())
        for row in test_suffix_dedup.brute_force(texts, 200)
    ]
    assert listed(queries.repeated_passages(spark, small_data)) == expected


def test_repeated_chunks(spark, small_data, texts):
    actual = listed(queries.repeated_chunks(spark, small_data), "doc_id", "text")
    assert actual == list(test_chunk_dedup.brute_force(texts))


def test_token_files(spark, small_data, texts):
    ids = [encode_token_ids(BYTES, text, 0) for _, text in texts]
    expected = zip(
        (row[0] for row in texts),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert listed(queries.token_file_documents(spark, small_data)) == list(expected)


def test_packing_uses_minimum_number_of_sequences(spark, small_data, texts):
    segments = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            checksum(ids[start : start + 4096]),
        )
        for doc_id, ids in (
            (doc_id, encode_token_ids(WORDS, text, 1)) for doc_id, text in texts
        )
        for start in range(0, len(ids), 4096)
    ]
    packed = listed(queries.packed_sequences(spark, small_data))
    assert [row[:5] for row in packed] == segments
    assert len({row[5] for row in packed}) == -(
        -sum(segment[3] for segment in segments) // 4096
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, small_data):
    labels = dict(read(small_data, "documents", "doc_id", "lang"))
    predicted = listed(queries.document_languages(spark, small_data))
    assert [row[:2] for row in predicted] == [
        (key, zlib.crc32(str(key).encode()) % 3 == 1) for key in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predicted
                if held_out
            ]
        )
        >= 0.95
    )


def test_base_license_notice_counts_are_exact(spark, small_data, texts):
    labels = dict(zip(queries.BASE_PHRASES, ["mit", "apache-2", "cc-by-nc"]))
    expected = []
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in texts):
        ngrams = (
            b" ".join([*words[start : start + 4], b""]).decode()
            for start in range(len(words))
        )
        matches = {
            pos: labels[phrase]
            for pos, ngram in enumerate(ngrams)
            for phrase in labels
            if ngram.startswith(f"{phrase} ")
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    actual = listed(queries.license_notices(spark, small_data))
    assert [row[:6] for row in actual] == expected and any(row[2] for row in expected)
    assert all(set(row[5].split(",")) <= {"", *row[6].split(",")} for row in actual)


def test_token_alignments(spark, small_data, texts):
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in test_token_alignment.brute_force(texts)
    ]
    assert listed(queries.token_alignments(spark, small_data)) == expected
