"""Predefined corpus queries, each a function of ``(spark, folder)`` over the Parquet tables in a folder.

Each query runs one operator with standard parameters over a full table, and summarizes texts and ids as counts and
hashes. Where the result is expressible in SQL, an adjacent ``*_SQL`` constant holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantrywatch.llm.chunk_dedup import dedup_chunks
from gantrywatch.llm.decontamination import find_contamination
from gantrywatch.llm.html_extraction import extract_main_text
from gantrywatch.llm.jaccard_join import similarity_groups
from gantrywatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from gantrywatch.llm.licenses import scan_licenses
from gantrywatch.llm.line_dedup import dedup_lines
from gantrywatch.llm.packing import tokenize_into_pieces, pack_pieces
from gantrywatch.llm.ranked_search import search
from gantrywatch.llm.segmentations import Vocabulary
from gantrywatch.llm.suffix_dedup import find_duplicate_substrings
from gantrywatch.llm.token_alignment import align_tokens
from gantrywatch.llm.token_files import read_documents, write_token_files
from gantrywatch.llm.tokenizing import get_vocabulary_path
from gantrywatch.llm.top_k import quantize, top_k
from gantrywatch.scratch import new_scratch_path

# License phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_HELD_OUT = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"

_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    duplicates_df = find_duplicate_substrings(read_table(spark, folder, "documents"))
    return duplicates_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors by quantized inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=64)
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT own.vec_id AS query_id, other.vec_id, list_dot_product(own.vector, other.vector)::BIGINT AS score
    FROM vectors own JOIN vectors other ON own.vec_id <> other.vec_id WHERE own.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to Arrow token files, then read back each document's offset, length and checksum."""
    output_path = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        get_vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_documents(spark, output_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.75."""
    return similarity_groups(read_table(spark, folder, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT own.doc_id, other.doc_id AS peer, count(*) AS n
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, peer FROM shared JOIN sizes own USING (doc_id) JOIN sizes other ON peer = other.doc_id
    WHERE 100 * n >= 75 * (own.n_shingles + other.n_shingles - n)
), reached(doc_id, peer) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT reached.doc_id, links.peer FROM reached JOIN links ON reached.peer = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(peer) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matched items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    item_cols = F.size("items").cast("long").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM items WHERE width > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM places JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on labeled ``docs``, holding out a third of the ids for evaluation."""
    vocabulary = Vocabulary.read(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return fit_language_model(docs.where(~F.expr(_HELD_OUT)), vocabulary)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document, and flag the documents held out from training."""
    docs = read_table(spark, folder, "documents")
    texts = docs.select("doc_id", F.expr(_HELD_OUT).alias("held_out"), "text")
    return identify_languages(texts, train_language_model(docs)).drop("text")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 4,096 token ids, each with a checksum of its ids."""
    return tokenize_into_pieces(
        docs, get_vocabulary_path("word_bpe_49k.json"), end_id=1
    ).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Bin-pack all document pieces into 4,096-token sequences, and return the position of each piece."""
    return pack_pieces(
        build_training_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions, and the positions of its exact ``BASE_PHRASES`` matches."""
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    scanned_df = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", base_matches
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages using content-defined chunking, and report how much was removed from each document."""
    return dedup_chunks(read_table(spark, folder, "documents")).drop("spans")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, reporting line counts and a hash of the remaining text."""
    deduped_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS text
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two vocabularies, reporting how common its links are and an alignment hash."""
    aligned_df = align_tokens(
        read_table(spark, folder, "documents"),
        get_vocabulary_path("byte_bpe_50k.json"),
        get_vocabulary_path("piece_bpe_32k.model"),
        keep_groups=lambda groups: F.when(groups == "", "").otherwise(
            F.sha2(groups, 256)
        ),
    )
    return aligned_df.select(
        *aligned_df.drop("groups").columns, F.col("groups").alias("groups_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return search(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        k=50,
    )


RANKED_DOCUMENTS_SQL = f"""
WITH words AS (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM words),
norms AS (
    SELECT doc_id, 50 + (50 * count(*) * documents) // terms AS norm
    FROM words, corpus GROUP BY doc_id, documents, terms
), postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, documents
), scored AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored QUALIFY rank <= 50
"""
