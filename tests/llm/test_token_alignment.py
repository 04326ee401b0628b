"""Tests for cross-tokenizer alignment, checked against each library's own full-text encoding."""

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gantrywatch.llm.pair_bitmaps import SEGMENT_DOCUMENTS, PairBitmaps
from gantrywatch.llm.tables import stored
from gantrywatch.llm.token_alignment import PairIndex, align_tokens, build_index_rows
from gantrywatch.llm.token_groups import Aligner, Links
from gantrywatch.llm.tokenizing import get_vocabulary_path
from tests.llm.corpora import make_text_block, documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed

COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"


def tokenizer_files():
    return get_vocabulary_path("byte_bpe_50k.json"), get_vocabulary_path(
        "piece_bpe_32k.model"
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_level_path, sp_model_path = map(str, tokenizer_files())
    tokenizer = Tokenizer.from_file(byte_level_path)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=sp_model_path)


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Split both tokenizations into aligned groups of token IDs at their shared byte boundaries.

    Byte-level tokens have one character per byte and always reproduce the input text.
    """
    if not text:
        return []
    byte_tokenizer, sp_tokenizer = libraries()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, sp_tokenizer.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    end_offsets = list(accumulate(map(len, a_encoding.tokens))), list(
        accumulate(map(len, b_bytes))
    )
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups_by_side = ([[]], [[]])
    for side_groups, ids, side_ends in zip(
        groups_by_side, (a_encoding.ids, b_ids), end_offsets
    ):
        for token_id, end in zip(ids, side_ends):
            side_groups[-1].append(token_id)
            if end in shared_boundaries:
                side_groups.append([])
    return list(zip(*groups_by_side))[:-1]


def written(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def count_links(groups) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for a_id, a_count in Counter(a_ids).items():
            for b_id, b_count in Counter(b_ids).items():
                links[a_id, b_id] += a_count * b_count
    return links


def brute_force(rows) -> list[tuple]:
    aligned = [
        (doc_id, groups, count_links(groups))
        for doc_id, text in rows
        for groups in [get_alignment_groups(text)]
    ]
    doc_freqs = Counter(pair for *_, links in aligned for pair in links)
    max_doc_freqs = defaultdict(int)
    for (a_id, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a_id] = max(max_doc_freqs[a_id], doc_freq)
    return sort_rows(
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n_links
                for pair, n_links in links.items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(n_links * doc_freqs[pair] for pair, n_links in links.items()),
            written(groups),
        )
        for doc_id, groups, links in aligned
    )


@cache
def aligner() -> Aligner:
    byte_level_path, sp_model_path = tokenizer_files()
    return Aligner(
        byte_level_path.read_text(encoding="utf-8"), sp_model_path.read_bytes()
    )


PARTS = [
    *"a ab'1.,\n\r\t\0é路🙂▁ 　́�",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    chunks = aligner().align(make_text_block(*texts), part_bytes=40)
    actual = [
        groups
        for _, alignment in chunks
        for groups in aligner().written(alignment).to_pylist()
    ]
    assert actual == [written(get_alignment_groups(text)) for text in texts]


def test_merged_bit_planes_preserve_link_counts_of_partial_bitmaps():
    def make_links(*rows: tuple[int, int, int]) -> Links:
        return Links(*np.array(rows).T)

    first = PairBitmaps.of_links(
        [
            make_links((7, 0, 1), (7, 0, 4), (9, 1, 1)),
            make_links((7, 0, 1), (7, 1, 2**40)),
        ],
        0,
    )
    second = PairBitmaps.of_links(
        [make_links((7, 0, 1), (7, SEGMENT_DOCUMENTS - 3, 3))], 2
    )
    pairs, n_documents, n_links, bit_planes = PairBitmaps.merged(
        [first, second]
    ).postings()
    assert (pairs.tolist(), n_documents.tolist(), n_links.tolist()) == (
        [7, 9],
        [4, 1],
        [2**40 + 10, 1],
    )

    totals = np.zeros((1, SEGMENT_DOCUMENTS), np.int64)
    PairBitmaps.unpacked(bit_planes).credit(totals, np.array([[10, 3]]))
    assert (
        totals[0, [0, 1, 2, -1]].tolist() == [60, 10 * 2**40 + 3, 10, 30]
        and np.count_nonzero(totals) == 4
    )


@pytest.mark.parametrize("segment_words", [1, 1 << 20])
def test_scores_match_brute_force(spark, strained_spark, segment_words):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, prose(doc_id % 70, 40 * (doc_id % 90))) for doc_id in range(300)),
    ]
    rows += [
        (400, "lost ▁ blank"),
        (401, "<|endoftext|> <s>"),
        (402, "a" * 300_001),
        (403, "=" * 50_000),
    ]
    session = strained_spark if segment_words == 1 else spark
    aligned_df = align_tokens(
        documents(session, rows), *tokenizer_files(), segment_words=segment_words
    )
    assert listed(aligned_df, *COLUMNS) == brute_force(rows)
    assert (
        listed(aligned_df.where("doc_id IN (400, 900, 901)"), *COLUMNS[1:])
        == [(0, 0, 0, 0, 0, 0, "")] * 3
    )


def test_tied_pairs_are_all_marked_best_and_documents_are_counted_once(spark):
    (((a_id,), b_ids),) = get_alignment_groups("12")
    index = PairIndex(
        stored(
            build_index_rows(
                documents(spark, [(1, "12 12"), (2, "12")]), *tokenizer_files()
            ),
            "index",
        )
    )
    assert listed(index.pair_counts()) == [
        (a_id, b_id, 2, 3, True) for b_id in sorted(b_ids)
    ]
    assert listed(
        index.document_scores(), "doc_id", "n_links", "n_best", "count_sum"
    ) == [(1, 6, 6, 12), (2, 3, 3, 6)]


def test_duplicate_documents_exceeding_segment_capacity(spark):
    session = spark.newSession()
    n_copies = 2 * SEGMENT_DOCUMENTS + 5
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(n_copies))
    docs_df = session.range(n_copies, numPartitions=1).selectExpr(
        "string(id) AS doc_id", "'the' AS text"
    )
    aligned_df = align_tokens(docs_df, *tokenizer_files())
    assert listed(aligned_df.groupBy("n_best", "count_sum").count()) == [
        (1, n_copies, n_copies)
    ]


def test_handles_empty_input_and_null_text(spark):
    assert listed(align_tokens(documents(spark, []), *tokenizer_files())) == []
    assert listed(
        align_tokens(documents(spark, [(1, None)]), *tokenizer_files()), *COLUMNS
    ) == [(1, *[0] * 6, "")]
