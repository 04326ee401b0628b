"""Tests for tokenization, token files and sequence packing."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gantrywatch.llm.packing import (
    tokenize_into_pieces,
    find_best_fit_combination,
    assemble_sequences,
    pack_pieces,
    plan_sequences,
)
from gantrywatch.llm.token_files import (
    TokenShard,
    to_arrow_uri,
    read_documents,
    read_manifest,
    write_token_files,
)
from gantrywatch.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, get_vocabulary_path
from gantrywatch.session import temporary_settings
from tests.llm.corpora import make_text_block, documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

# Synthetic fragments that exercise edge cases at chunk boundaries.
FRAGMENTS = [*" \n  \n\t\r\x1e\x85\xa0\u2003\u3000.,'!|~09é×ßİΣς\u0301\u0338=路😀"]
FRAGMENTS += ["the", "Word", "'s", "'ll", "<|endoftext|>"]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(name)))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer(name).to_str(), end_id=7)


def encode_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(make_text_block(*texts))
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("texts", [("\n\n", "."), ("a  ", "", "b")])
def test_trailing_whitespace_is_encoded_independently_of_next_text(texts):
    ids, _ = encoder(BYTES).encode(make_text_block(*texts))
    assert ids.tolist() == [
        token for text in texts for token in encode_token_ids(BYTES, text, 7)
    ]


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    text = "One,\ntwo."
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    assert Encoder(prefix_space_tokenizer.to_str(), 0).encode(make_text_block(text))[
        0
    ].tolist() == [*prefix_space_tokenizer.encode(text).ids, 0]


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rows = [*((n * 7 % 50, prose(n, n)) for n in range(50)), *make_edge_case_rows()]
    output_dir = str(tmp_path / "token files")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            output_dir,
            get_vocabulary_path(BYTES),
            0,
            64,
            batch_sequences=4,
        )

    actual = listed(
        read_documents(spark, output_dir), "start", "n_tokens", "doc_id", "ids"
    )
    starts, token_counts, doc_ids, ids = zip(*actual)
    ids = [np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist() for token_bytes in ids]
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (doc_id, encode_token_ids(BYTES, text, 0)) for doc_id, text in rows
    )
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == [0, *accumulate(map(len, ids))][:-1] and list(
        token_counts
    ) == list(map(len, ids))

    manifest = listed(read_manifest(spark, output_dir), "file", "n_sequences")
    token_stream = []
    for name, n_sequences in manifest:
        shard = TokenShard(f"{output_dir}/{name}")
        assert len(shard) == n_sequences
        for tokens, mask in (shard[i] for i in range(n_sequences)):
            assert len(tokens) == len(mask) == 64 and not tokens.flags.owndata
            token_stream += tokens[mask.to_pylist()].tolist()
    assert len(manifest) > 1 and token_stream == [
        token for doc_tokens in ids for token in doc_tokens
    ]
    assert pa.ipc.open_file(f"{output_dir}/{manifest[0][0]}").schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 64)

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows[:1]), output_dir, get_vocabulary_path(BYTES), 0
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 50),
)
def test_best_fit_combination_maximizes_used_capacity(histogram, capacity):
    combination = find_best_fit_combination(histogram, capacity)
    totals = (
        sum(map(int.__mul__, histogram, counts))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert combination <= Counter(histogram) and sum(combination.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_packing_plan_is_compact_with_little_padding_for_billions_of_pieces():
    assert (
        sum(
            n_sequences
            for _, n_sequences in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)
        )
        == 2
    )
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**10) // length for length in range(1, 513)}
    plan = list(plan_sequences(histogram, 512))
    packed_counts = Counter()
    for combination, n_sequences in plan:
        packed_counts.update(
            {length: count * n_sequences for length, count in combination.items()}
        )
    assert packed_counts == histogram and len(plan) < 2000
    assert sum(n_sequences for _, n_sequences in plan) * 512 < 1.001 * sum(
        map(int.__mul__, histogram, histogram.values())
    )


def test_every_piece_is_packed_once_and_without_gaps(spark):
    full_length_row = (800, "a " * 99)
    rows = [
        *((n, prose(n, n % 40)) for n in range(150)),
        *((200 + n, "same") for n in range(90)),
        full_length_row,
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, rows), get_vocabulary_path(WORDS), 1, 100
        ),
        100,
    )
    expected = [
        (
            doc_id,
            start // 100,
            start,
            len(ids[start : start + 100]),
            ids[start : start + 100].tobytes(),
        )
        for doc_id, ids in (
            (doc_id, np.array(encode_token_ids(WORDS, text, 1), TOKEN_ID_DTYPE))
            for doc_id, text in rows
        )
        for start in range(0, len(ids), 100)
    ]
    packed_rows = listed(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids"
    )
    assert sort_rows(row[2:] for row in packed_rows) == sort_rows(expected)

    sequences = {
        sequence_id: list(pieces)
        for sequence_id, pieces in groupby(packed_rows, lambda row: row[0])
    }
    for pieces in sequences.values():
        end_offsets = list(accumulate(piece[5] for piece in pieces))
        assert [piece[1] for piece in pieces] == [0, *end_offsets[:-1]] and end_offsets[
            -1
        ] <= 100
    assert len(sequences) <= sum(row[3] for row in expected) / 100 + 2
    expected_sequences = [
        (sequence_id, b"".join(piece[6] for piece in pieces))
        for sequence_id, pieces in sequences.items()
    ]
    assert (
        listed(assemble_sequences(packed_df), "sequence_id", "ids")
        == expected_sequences
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_vocabulary_path(BYTES), 0
    )
    assert not read_documents(spark, str(tmp_path)).collect()
    assert not pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_vocabulary_path(WORDS), 1)
    ).collect()


def test_to_arrow_uri_maps_hadoop_schemes_and_rejects_unsupported_ones():
    assert to_arrow_uri("s3a://bucket/tokens") == "s3://bucket/tokens"
    assert [to_arrow_uri(uri) for uri in ("file:/tokens", "/tokens")] == [
        "file:/tokens",
        "/tokens",
    ]
    with pytest.raises(ValueError, match="cannot be kept"):
        to_arrow_uri("ftp://example.org/tokens")


def test_repacking_overwrites_existing_sequence_id_and_offset(spark):
    schema = "doc_id bigint, piece int, sequence_id string, offset string"
    pieces_df = documents(spark, [(3, 0, "old", "old"), (5, 0, None, None)], schema)
    packed_df = pack_pieces(
        pieces_df.withColumn("length", pieces_df.doc_id), capacity=8
    )
    assert listed(packed_df, "length", "sequence_id", "offset", "rank") == [
        (3, 0, 5, "given"),
        (5, 0, 0, "given"),
    ]
