"""Token alignment between two tokenizers over a corpus, e.g. for transferring a model to another vocabulary.

A *group* ends wherever both tokenizers end a token at the same byte, and each token in a group is *linked* to every
token from the other tokenizer in that group. For each pair of token ids and each corpus segment, an inverted index
stores compressed bitmaps of the documents that link the pair. Popcounts give the corpus-wide counts, and the postings
map those counts back to the documents. Texts are therefore tokenized once and never shuffled, and even the most
frequent pair takes only one row per segment.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gantrywatch.llm.arrays import as_numpy
from gantrywatch.llm.pair_bitmaps import SEGMENT_DOCUMENTS, PairBitmaps
from gantrywatch.llm.tables import Workspace, stored, get_column_type, text_or_empty
from gantrywatch.llm.texts import WorkerSingleton, iter_text_blocks
from gantrywatch.llm.token_groups import ID_BITS, Aligner

# A segment is flushed once its bitmaps reach about this many words, which bounds each task's memory use.
SEGMENT_WORDS = 1 << 20

_SIZES_DDL = "n_a long, n_b long, n_groups long, n_links long"
_POSTING_DDL = "a_id int, b_id int, n_documents long, n_links long, planes binary"
_PAIR_COLUMNS = ["a_id", "b_id"]


def align_tokens(
    docs: DataFrame,
    byte_level_file: str | Path,
    piece_model_file: str | Path,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    segment_words: int = SEGMENT_WORDS,
) -> DataFrame:
    """Align each document's tokens from tokenizer A (byte-level BPE) with those from tokenizer B (SentencePiece).

    Both encode the text with a leading space and treat special tokens in it as plain text. The result has ``doc_id``,
    the token, group and link counts, and the ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``. That column is about four
    times the size of the text, so ``keep_groups`` can reduce it before it is stored. A pair's count is the number of
    documents that link it. ``count_sum`` is the sum of that count over a document's links, and ``n_best`` is the
    number of links whose pair has the highest count for its A id, including ties.

    Null and empty texts, and texts that either tokenizer does not reproduce byte for byte, get zero counts and no
    groups. Texts of any length are aligned in full. Duplicate rows and rows with null or duplicate ids each count as
    a separate document. Other columns are dropped, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        index_rows = build_index_rows(
            docs, byte_level_file, piece_model_file, keep_groups, segment_words
        )
        return stored(
            PairIndex(workspace.store(index_rows)).document_scores(), "token-alignment"
        )


def build_index_rows(
    docs: DataFrame,
    byte_level_file: str | Path,
    piece_model_file: str | Path,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    segment_words: int = SEGMENT_WORDS,
) -> DataFrame:
    """Build the rows to materialize for a ``PairIndex``. Each has a ``segment`` and a ``document`` or ``posting``."""
    tokenizer_definitions = (
        Path(byte_level_file).read_text(encoding="utf-8"),
        Path(piece_model_file).read_bytes(),
    )
    aligner = WorkerSingleton(docs.sparkSession, Aligner, *tokenizer_definitions)
    document_ddl = f"number int, doc_id {get_column_type(docs, 'doc_id')}, {_SIZES_DDL}, groups string"
    schema = StructType.fromDDL(
        f"segment long, document struct<{document_ddl}>, posting struct<{_POSTING_DDL}>"
    )
    index_partition = partial(
        _index_partition, aligner, to_arrow_schema(schema), segment_words
    )
    index_rows = docs.select("doc_id", text_or_empty()).mapInArrow(
        index_partition, schema
    )
    return index_rows.withColumn(
        "document",
        F.col("document").withField("groups", keep_groups(F.col("document.groups"))),
    )


class PairIndex:
    """The materialized output of ``build_index_rows``. Segment and document numbers are valid only within one table."""

    def __init__(self, rows: DataFrame):
        self.documents = rows.where(F.col("document.number").isNotNull()).select(
            "segment", "document.*"
        )
        self.postings = rows.where(F.col("posting.a_id").isNotNull()).select(
            "segment", "posting.*"
        )

    def pair_counts(self) -> DataFrame:
        """Return each pair's ``n_documents`` and ``n_links``, and whether it has the most documents for its A id."""
        totals = self.postings.groupBy(_PAIR_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in ("n_documents", "n_links"))
        )
        max_documents = F.max("n_documents").over(Window.partitionBy("a_id"))
        return totals.withColumn("is_best", F.col("n_documents") == max_documents)

    def document_scores(self) -> DataFrame:
        """Return the documents with their ``n_best`` and ``count_sum`` scores."""
        counts = self.pair_counts().drop("n_links").hint("shuffle_hash")
        postings_with_counts = (
            self.postings.selectExpr("segment AS owner", *_PAIR_COLUMNS, "planes")
            .join(counts, _PAIR_COLUMNS)
            .drop(*_PAIR_COLUMNS)
        )
        schema = f"{self.documents.drop('segment', 'number').schema.toDDL()}, n_best long, count_sum long"
        return (
            self.documents.groupBy("segment")
            .cogroup(postings_with_counts.groupBy("owner"))
            .applyInArrow(_score_documents, schema)
        )


class _SegmentBuilder:
    """Accumulates the bitmaps of a task's current index segment."""

    def __init__(self, number: int, schema: pa.Schema):
        self.number = number
        self.documents = 0
        self.words = 0
        self._schema, self._parts = schema, []

    def add(
        self, bitmaps: PairBitmaps, documents: dict[str, np.ndarray | pa.Array]
    ) -> pa.RecordBatch:
        """Buffer the partial bitmaps for the next documents and return their document rows."""
        doc_numbers = self.documents + np.arange(len(documents["doc_id"]))
        self._parts.append(bitmaps)
        self.documents += len(doc_numbers)
        self.words += len(bitmaps.keys)
        return self._rows("document", number=doc_numbers, **documents)

    def close(self) -> pa.RecordBatch:
        """Merge the buffered bitmaps and return the posting rows."""
        pairs, n_documents, n_links, planes = PairBitmaps.merged(self._parts).postings()
        id_columns = {"a_id": pairs >> ID_BITS, "b_id": pairs & (1 << ID_BITS) - 1}
        return self._rows(
            "posting",
            **id_columns,
            n_documents=n_documents,
            n_links=n_links,
            planes=planes,
        )

    def _rows(self, kind: str, **fields: np.ndarray | pa.Array) -> pa.RecordBatch:
        values = (
            pa.record_batch(fields)
            .to_struct_array()
            .cast(self._schema.field(kind).type)
        )
        null_columns = {
            field.name: pa.nulls(len(values), field.type) for field in self._schema
        }
        return pa.record_batch(
            {
                **null_columns,
                "segment": np.full(len(values), self.number),
                kind: values,
            },
            self._schema,
        )


def _index_partition(
    shared: WorkerSingleton,
    schema: pa.Schema,
    segment_words: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aligner: Aligner = shared.get()
    segment = _SegmentBuilder(TaskContext.get().partitionId() << 32, schema)
    bounded_batches = (
        batch.slice(offset, SEGMENT_DOCUMENTS)
        for batch in batches
        for offset in range(0, len(batch), SEGMENT_DOCUMENTS)
    )
    for block in iter_text_blocks(bounded_batches):
        for row_slice, alignment in aligner.align(block):
            doc_ids = block.rows["doc_id"][row_slice]
            if (
                segment.words >= segment_words
                or segment.documents + len(doc_ids) > SEGMENT_DOCUMENTS
            ):
                yield segment.close()
                segment = _SegmentBuilder(segment.number + 1, schema)
            bitmaps = PairBitmaps.of_links(alignment.links(), segment.documents)
            yield segment.add(
                bitmaps,
                {
                    "doc_id": doc_ids,
                    **alignment.sizes(),
                    "groups": aligner.written(alignment),
                },
            )
    yield segment.close()


def _score_documents(documents: pa.Table, postings: pa.Table) -> pa.Table:
    totals = np.zeros((2, len(documents)), np.int64)
    for batch in postings.to_batches(max_chunksize=8192):
        weights = np.array(
            [as_numpy(batch["is_best"]), as_numpy(batch["n_documents"])], np.int64
        )
        PairBitmaps.unpacked(batch["planes"]).credit(totals, weights)
    n_best, count_sum = totals[:, as_numpy(documents["number"])]
    result = documents.drop_columns(["segment", "number"])
    return result.append_column("n_best", pa.array(n_best)).append_column(
        "count_sum", pa.array(count_sum)
    )
