import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gantrywatch.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gantrywatch.llm.segmentations import Lattice, Vocabulary
from tests.llm.corpora import documents, make_edge_case_rows
from tests.rows import listed

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"abab", b" abb"]

# Synthetic languages. The first two share an alphabet.
SYLLABLES = {
    "one": ["ab", "abab", "abb"],
    "two": ["aaa", "bbb", "baa"],
    "three": ["ka", "lo", "路"],
}


def segmentations(text: bytes):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


def generate_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(25))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(language, n), language)
        for n in range(30)
        for language in SYLLABLES
    ]
    rows += [
        (None, None, "ghost"),
        (1, "", "ghost"),
        (2, generate_text("one", 0), None),
    ]
    return fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA),
        Vocabulary.of(PIECES),
        sample_documents=20,
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary.of(PIECES)
    words = [b"a", b"abab", b"abbababa", b"bb"]
    weights = np.log(np.random.default_rng(1).random((vocabulary.size, 2)))
    lattice = Lattice(vocabulary, pa.array(words))
    expected_counts = np.zeros(weights.shape)
    for index, (word, actual) in enumerate(
        zip(words, lattice.log_likelihoods(weights))
    ):
        paths = list(segmentations(b" " + word))
        likelihoods = np.exp([weights[path].sum(axis=0) for path in paths])
        assert actual == pytest.approx(np.log(likelihoods.sum(axis=0)))
        for path, posterior in zip(
            paths, (likelihoods / likelihoods.sum(axis=0))[:, index % 2]
        ):
            np.add.at(expected_counts[:, index % 2], path, posterior * (index + 1))
    assert lattice.expected_counts(
        weights, np.arange(4) % 2, np.arange(1, 5)
    ) == pytest.approx(expected_counts)


def forward_log_sums(text: bytes, weights: dict[bytes, float]) -> list[float]:
    """Reference forward algorithm: return the log of the total weight of all segmentations of each prefix."""
    log_sums = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(end - 4, 0), end) if text[start:end] in weights
        )
        log_sums.append(
            np.logaddexp.reduce(
                [log_sums[start] + weights[text[start:end]] for start in starts]
            )
        )
    return log_sums


@pytest.mark.parametrize(
    "word",
    ["ab" * 300, "abba" * 500 + "b", "路口路" * 400],
    ids=["uncut", "parts", "no blanks"],
)
def test_long_word_likelihood_matches_forward_algorithm(word):
    pieces = [
        *PIECES,
        "路".encode(),
        "口路".encode()[1:5],
        *(bytes([byte]) for byte in set("路口".encode())),
    ]
    vocabulary = Vocabulary.of(pieces)
    weights = np.log(np.random.default_rng(2).random((vocabulary.size, 1)))
    expected = forward_log_sums(f" {word}".encode(), dict(zip(pieces, weights[:, 0])))[
        -1
    ]
    assert Lattice(vocabulary, pa.array(["a", word, "b"])).log_likelihoods(weights)[
        1
    ] == pytest.approx(expected)


def test_fit_and_scores_match_reference_expectation_maximisation(spark):
    pieces = list(dict.fromkeys([*PIECES, *(bytes([byte]) for byte in range(256))]))
    labelled = [
        (n, generate_text(language, n), language)
        for language, size in (("one", 3), ("two", 1))
        for n in range(size)
    ]
    uniform = dict.fromkeys(pieces, -np.log(len(pieces)))

    def run_em_step(weights: dict[bytes, float], language: str) -> dict[bytes, float]:
        counts = Counter()
        reversed_weights = {piece[::-1]: weight for piece, weight in weights.items()}
        for word in (
            f" {word}".encode()
            for _, text, label in labelled
            if label == language
            for word in text.split()
        ):
            forward = forward_log_sums(word, weights)
            backward = forward_log_sums(word[::-1], reversed_weights)[::-1]
            for start, end in itertools.combinations(range(len(word) + 1), 2):
                if (piece := word[start:end]) in weights:
                    counts[piece] += np.exp(
                        forward[start] + weights[piece] + backward[end] - forward[-1]
                    )
        return {
            piece: np.log(0.999 * counts[piece] / counts.total() + 0.001 / len(pieces))
            for piece in pieces
        }

    models = [
        *(
            run_em_step(run_em_step(uniform, language), language)
            for language in ("one", "two")
        ),
        uniform,
    ]
    texts = ["a", "ab", "Ba, b!", "bbb", "aab ba", "zz"]
    expected = []
    for text in texts:
        words = [f" {word}".encode() for word in re.findall("[a-z]+", text.lower())]
        joint = np.exp(
            [
                sum(forward_log_sums(word, model)[-1] for word in words)
                for model in models
            ]
        ) * [0.75, 0.25, 0.001]
        expected.append(
            (
                ("one", "two")[joint[:2].argmax()],
                pytest.approx(joint[:2].max() / joint.sum(), rel=1e-4),
            )
        )

    fitted_model = fit_language_model(
        documents(spark, labelled, LABELLED_SCHEMA), Vocabulary.of(PIECES), passes=2
    )
    actual = listed(
        identify_languages(documents(spark, enumerate(texts)), fitted_model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual] == expected


def test_classifies_unseen_texts_and_handles_edge_cases(spark, model):
    rows = [
        (n, generate_text(language, n), language)
        for n in range(100, 130)
        for language in SYLLABLES
    ]
    edge_cases = [
        (doc_id, text, "any" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in make_edge_case_rows()
    ]
    predictions = identify_languages(
        documents(spark, rows + edge_cases, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("one", "three", "two") and [
        row.key for row in predictions
    ] == ["given"] * len(rows + edge_cases)
    for row in predictions:
        if row.lang == "any":
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == (
                row.lang,
                pytest.approx(int(row.lang != "und")),
            )


def test_filter_keeps_only_requested_languages(spark, model):
    rows = [
        *[(1, generate_text("one", 1))] * 2,
        (2, generate_text("two", 1)),
        (3, "42"),
        (4, None),
        (5, "жук жужжит"),
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_by_language(docs_df, model, languages=("one", "three"))
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        listed(filtered_df, "doc_id", "score")
    ) == {(1, "given"): 2}


def test_tie_resolves_to_first_label(spark):
    docs_df = documents(spark, [(1, "ab", "y"), (2, "ab", "x")], LABELLED_SCHEMA)
    tied_model = fit_language_model(docs_df, Vocabulary.of(PIECES), passes=1)
    assert (
        listed(identify_languages(docs_df, tied_model), "lang_pred", "score")
        == [("x", pytest.approx(0.5))] * 2
    )


def test_empty_input(spark, model):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    docs_df = documents(spark, [(1, "ab"), (2, "42")])
    empty_model = fit_language_model(empty_df, Vocabulary.of(PIECES))
    assert not identify_languages(empty_df, model).collect()
    assert (
        listed(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert listed(filter_by_language(docs_df, empty_model), "doc_id") == [(1,)]
