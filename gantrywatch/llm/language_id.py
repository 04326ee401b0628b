"""Language identification with one unigram model per language over a shared public vocabulary.

Each language is a probability distribution over subword pieces. A text's likelihood is marginalized over all
tokenizations, so each language can segment a word differently. Pieces never cross word boundaries, so the likelihood
factorizes over words and the forward algorithm runs once per distinct word. An additional uniform background model
represents all languages not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import as_numpy, flatten_bytes, parent_indices, batch_slices
from gantrywatch.llm.segmentations import Lattice, Vocabulary
from gantrywatch.llm.tables import Workspace, text_or_empty
from gantrywatch.llm.texts import (
    LETTER_SPLITTER,
    WorkerSingleton,
    TextBlock,
    WordCache,
    iter_text_blocks,
)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 3000
MAX_LANGUAGES = 500
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
# Fraction of each language's probability mass spread uniformly, so that an unseen piece never rules out a language.
_SMOOTHING = 0.001
# Prior probability that a text is in none of the trained languages.
_UNKNOWN_LANGUAGE_PRIOR = 0.001
_MAX_LATTICE_CELLS = 1 << 17
_CACHE_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of each piece (rows) in each of the ``languages`` (columns), and the language log priors."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    sample_documents: int = SAMPLE_DOCUMENTS,
    passes: int = 3,
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` columns by expectation maximisation over all segmentations.

    Priors are computed from all rows. Piece probabilities are estimated from a deduplicated, hash-based sample of up
    to roughly ``sample_documents`` texts per language. Rows with a null label or a null or empty text are skipped,
    other columns are ignored, and empty input returns a model with no languages. To bound the model size, more than
    ``MAX_LANGUAGES`` distinct labels raise a ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty()
    ).where("lang IS NOT NULL AND text != ''")
    doc_counts = dict(
        sorted(valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} different labels.")
    piece_counts = np.ones((vocabulary.size, len(doc_counts)))
    if doc_counts:
        sample_rates = [sample_documents / count for count in doc_counts.values()]
        lang_lookup = spark.createDataFrame(
            pa.table(
                {
                    "lang": list(doc_counts),
                    "language": range(len(doc_counts)),
                    "share": sample_rates,
                }
            )
        )
        is_sampled = F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < F.col("share") * (
            1 << 52
        )
        sample = (
            valid_docs.join(F.broadcast(lang_lookup), "lang")
            .where(is_sampled)
            .select("language", "text")
            .distinct()
        )
        with Workspace(spark) as workspace:
            word_counts = sample.mapInArrow(
                _count_words, "language long, word binary, count long"
            )
            word_counts = workspace.store(
                word_counts.groupBy("language", "word").agg(
                    F.sum("count").alias("count")
                )
            )
            for _ in range(passes):
                piece_counts = _compute_expected_counts(
                    word_counts, vocabulary, _smoothed_log_probabilities(piece_counts)
                )
    priors = np.array(list(doc_counts.values()), float) / max(
        1, sum(doc_counts.values())
    )
    return LanguageModel(
        vocabulary,
        tuple(doc_counts),
        _smoothed_log_probabilities(piece_counts),
        np.log(priors),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most probable trained language of each ``text`` as ``lang_pred``, and its probability as ``score``.

    The score is near 0 for a text in none of the trained languages. Only the text is used, and it is never truncated.
    Ties go to the label that sorts first. Texts that are null, empty or contain no letters get 'und' and a score of 0,
    as do all texts if the model has no languages. Empty input returns an empty result.
    All rows are preserved, including duplicates, as are all columns except an existing ``lang_pred`` or ``score``.
    """
    background = np.full((model.vocabulary.size, 1), -np.log(model.vocabulary.size))
    weights = np.hstack([model.log_probabilities, background]).astype(np.float32)
    scorer = WorkerSingleton(
        docs.sparkSession, _make_word_scorer, tuple(model.vocabulary), weights
    )
    labels = model.languages
    log_priors = np.append(model.log_priors, np.log(_UNKNOWN_LANGUAGE_PRIOR))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        label_idx = np.full(len(texts), len(labels))
        scores = np.zeros(len(texts))
        if labels and len(texts):
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            log_joint = (
                np.concatenate(
                    [_log_likelihoods(block, scorer.get()) for block in blocks]
                )
                + log_priors
            )
            has_letter = as_numpy(pc.match_substring_regex(texts, _LETTER_PATTERN))
            label_idx[has_letter] = log_joint[has_letter, :-1].argmax(axis=1)
            scores[has_letter] = np.exp(
                log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )[has_letter]
        predicted_labels = pa.array([*labels, UNDETERMINED]).take(label_idx)
        return pa.StructArray.from_arrays(
            [predicted_labels, scores], ["lang_pred", "score"]
        )

    predictions = docs.drop("lang_pred", "score").select(
        F.struct("*").alias("row"), predict(text_or_empty()).alias("guess")
    )
    return predictions.select("row.*", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: tuple[str, ...] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null, empty or contain no letters are always
    dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("given"), "text"), model
    )
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.where(
        is_allowed & (F.col("score") >= min_score) & (F.col("score") > 0)
    ).select("given.*")


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / np.maximum(counts.sum(axis=0), np.finfo(float).tiny)
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / len(counts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = LETTER_SPLITTER.split(block)
        occurrences = pa.table(
            {
                "language": block.rows["language"].take(parent_indices(words.bounds)),
                "word": words.values,
            }
        )
        word_counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        yield from word_counts.rename_columns({"count_all": "count"}).to_batches()


def _compute_expected_counts(
    words: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step, aggregating expected piece counts within each partition and then across partitions."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), log_probabilities)
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = Vocabulary(*broadcast_model.value[0])
        weights = broadcast_model.value[1]
        totals = np.zeros(weights.shape)
        for batch in batches:
            for rows in (
                batch[batch_slice]
                for batch_slice in _lattice_batch_slices(batch["word"], 1)
            ):
                languages_and_counts = as_numpy(rows["language"]), as_numpy(
                    rows["count"]
                )
                totals += Lattice(trie, rows["word"]).expected_counts(
                    weights, *languages_and_counts
                )
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": totals.ravel()[nonzero_idx]}
        )

    sparse_counts = (
        words.mapInArrow(compute_partial_counts, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(log_probabilities.shape)
    counts.flat[as_numpy(sparse_counts[0])] = as_numpy(sparse_counts[1])
    return counts


def _make_word_scorer(trie: tuple, log_probabilities: np.ndarray) -> WordCache:
    vocabulary = Vocabulary(*trie)
    num_languages = log_probabilities.shape[1]

    def score_words(words: pa.Array) -> pa.Array:
        lattices = (
            Lattice(vocabulary, words[batch_slice])
            for batch_slice in _lattice_batch_slices(words, num_languages)
        )
        scores = [
            log_probabilities[:0],
            *(lattice.log_likelihoods(log_probabilities) for lattice in lattices),
        ]
        return pa.FixedSizeListArray.from_arrays(
            pa.array(np.concatenate(scores).ravel()), num_languages
        )

    return WordCache(score_words, _CACHE_BYTES)


def _lattice_batch_slices(words: pa.Array, num_models: int) -> Iterator[slice]:
    return batch_slices(
        np.diff(flatten_bytes(words)[1]) + 1, max(1, _MAX_LATTICE_CELLS // num_models)
    )


def _log_likelihoods(block: TextBlock, cache: WordCache) -> np.ndarray:
    """Return the log-likelihood of each text in each language, summed over the text's words."""
    words = LETTER_SPLITTER.split(block)
    cached_scores, word_idx = cache.lookup(words.values)
    scores = (
        cached_scores.flatten().to_numpy().reshape(-1, cached_scores.type.list_size)
    )
    row_idx = parent_indices(words.bounds)
    return np.stack(
        [
            np.bincount(row_idx, column[word_idx], len(block.rows))
            for column in scores.T
        ],
        axis=1,
    )
