"""Token ids stored as Arrow files, giving training jobs zero-copy random access to sequences without decoding.

A dataset is a directory of shards plus a Parquet ``manifest``. A shard is an Arrow IPC file: a stream of record
batches with a footer that indexes them. Each row is a sequence, with the fixed-size lists ``input_ids`` and
``attention_mask`` and a list of the ``documents`` that end in that sequence. Documents are packed across sequence
boundaries, and only a shard's last sequence is padded. All batches in a shard but the last have the same row count.
"""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import binary_column, list_column
from gantrywatch.llm.tables import Corpus, get_column_type
from gantrywatch.llm.texts import iter_text_blocks
from gantrywatch.llm.tokenizing import (
    ENCODED_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    create_worker_encoder,
)
from gantrywatch.sources import files

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256

# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems that PyArrow supports.
_ARROW_SCHEMES = {
    **{scheme: scheme for scheme in ("file", "hdfs", "viewfs", "gs", "abfs", "abfss")},
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
}


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory in ascending ``doc_id`` order.

    Each shuffle partition becomes one shard. A shard is moved to its final name only once complete, and task retries
    are idempotent, writing identical bytes. The directory must be on a file system that both Spark and PyArrow support.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed. Every row is
    written: null ids sort last, and rows with the same id are ordered deterministically by their text. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    corpus = Corpus(docs)
    if next(files.list_names(corpus.spark, output_dir), None):
        raise FileExistsError(f"{output_dir} is not empty.")
    uri = to_arrow_uri(files.qualify_uri(corpus.spark, output_dir))
    encoder = create_worker_encoder(corpus.spark, tokenizer_file, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_text_blocks(batches, ENCODED_BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        file_name = f"shard-{TaskContext.get().partitionId():08d}.arrow"
        file_system, root = fs.FileSystem.from_uri(uri)
        file_system.create_dir(root)
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
        token_type = pa.uint16() if encoder.get().id_limit <= 1 << 16 else pa.uint32()
        schema = _shard_schema(
            token_type, first_block.rows["doc_id"].type, sequence_length
        )
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, schema
        ) as sink:
            writer = _SequenceWriter(sink, schema, batch_sequences)
            for block in chain([first_block], blocks):
                writer.add(block.rows["doc_id"], *encoder.get().encode(block))
            writer.finish(padding=end_id)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": first_block.rows["doc_id"][:1],
                "n_tokens": [writer.n_tokens],
            }
        )

    sorted_docs = (
        corpus.rows.select("key", "doc_id", "text")
        .repartitionByRange("key")
        .sortWithinPartitions("key")
    )
    shards = sorted_docs.mapInArrow(
        write_shard,
        f"file string, first_doc_id {get_column_type(sorted_docs, 'doc_id')}, n_tokens long",
    )
    shards = shards.withColumn(
        "n_sequences", F.ceil(F.col("n_tokens") / sequence_length)
    )

    # There is only one row per shard, so an unpartitioned window is fine for the running totals.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        f"first_{unit}": F.coalesce(
            F.sum(f"n_{unit}s").over(preceding_shards), F.lit(0)
        )
        for unit in ("token", "sequence")
    }
    shards.withColumns(offset_columns).write.parquet(f"{output_dir}/manifest")


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI or local path to its PyArrow form. Raises ``ValueError`` for an unsupported file system."""
    scheme = urlsplit(uri).scheme
    if scheme and scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"Token files cannot be kept at {uri}; use one of {', '.join(_ARROW_SCHEMES)}."
        )
    return _ARROW_SCHEMES.get(scheme, "") + uri[len(scheme) :]


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each shard's ``file``, ``first_doc_id``, ``n_tokens``, ``n_sequences``, ``first_token`` and ``first_sequence``."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the dataset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    uri = to_arrow_uri(files.qualify_uri(spark, dataset_dir))
    manifest = read_manifest(spark, dataset_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{uri}/{shard['file']}").documents(
                shard["first_token"]
            )

    shards = manifest.select("file", "first_token").repartition(
        max(1, manifest.count())
    )
    schema = f"doc_id {get_column_type(manifest, 'first_doc_id')}, start long, n_tokens long, ids binary"
    return shards.mapInArrow(read_shards, schema)


class TokenShard:
    """Random-access reader for one shard that does not need Spark. Local files are memory-mapped."""

    def __init__(self, uri: str):
        file_system, path = fs.FileSystem.from_uri(to_arrow_uri(uri))
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self._current = 0, self._file.get_batch(0)
        self._batch_sequences = len(self._current[1])
        self.sequence_length = self._file.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_batch_index = self._file.num_record_batches - 1
        return last_batch_index * self._batch_sequences + len(
            self._batch(last_batch_index)
        )

    def __getitem__(self, sequence_index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask (false for padding) as zero-copy views of the file."""
        batch_index, row_index = divmod(sequence_index, self._batch_sequences)
        if not 0 <= batch_index < self._file.num_record_batches:
            raise IndexError(sequence_index)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, end)`` of the shard, which may span sequences."""
        batch_tokens = self._batch_sequences * self.sequence_length
        chunks = []
        for batch_index in range(start // batch_tokens, (end - 1) // batch_tokens + 1):
            token_ids = self._batch(batch_index)["input_ids"].flatten().to_numpy()
            chunks.append(
                token_ids[
                    max(0, start - batch_index * batch_tokens) : end
                    - batch_index * batch_tokens
                ]
            )
        return np.concatenate(chunks)

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this shard's rows for ``read_documents``, given the shard's token offset in the dataset."""
        for batch_index in range(self._file.num_record_batches):
            doc_ids, starts, token_counts = (
                self._batch(batch_index)["documents"].flatten().flatten()
            )
            if len(doc_ids):
                offsets = np.append(
                    starts, starts[-1].as_py() + token_counts[-1].as_py()
                )
                token_ids = binary_column(
                    self.tokens(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE),
                    offsets - offsets[0],
                )
                columns = {
                    "doc_id": doc_ids,
                    "start": first_token + offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": token_ids,
                }
                yield pa.record_batch(columns)

    def _batch(self, batch_index: int) -> pa.RecordBatch:
        if self._current[0] != batch_index:
            self._current = batch_index, self._file.get_batch(batch_index)
        return self._current[1]


def _shard_schema(
    token_type: pa.DataType, doc_id_type: pa.DataType, sequence_length: int
) -> pa.Schema:
    document_type = pa.struct(
        {"doc_id": doc_id_type, "start": pa.int64(), "n_tokens": pa.int64()}
    )
    column_types = (
        pa.list_(token_type, sequence_length),
        pa.list_(pa.bool_(), sequence_length),
        pa.list_(document_type),
    )
    return pa.schema(zip(("input_ids", "attention_mask", "documents"), column_types))


class _SequenceWriter:
    """Packs variable-length documents into fixed-size batches, buffering less than one batch between calls."""

    def __init__(
        self,
        sink: pa.ipc.RecordBatchFileWriter,
        schema: pa.Schema,
        batch_sequences: int,
    ):
        self._sink, self._schema = sink, schema
        self._length = schema.field("input_ids").type.list_size
        self._batch_tokens = batch_sequences * self._length
        self._ids = np.empty(
            0, schema.field("input_ids").type.value_type.to_pandas_dtype()
        )
        self._documents = pa.array([], schema.field("documents").type.value_type)
        self._written = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        fields = [doc_ids, self.n_tokens + offsets[:-1], np.diff(offsets)]
        new_documents = pa.StructArray.from_arrays(fields, type=self._documents.type)
        self._documents = pa.concat_arrays([self._documents, new_documents])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        self.n_tokens += len(token_ids)
        while len(self._ids) >= self._batch_tokens:
            self._write_batch()

    def finish(self, padding: int) -> None:
        if len(self._ids):
            self._ids = np.pad(
                self._ids, (0, -len(self._ids) % self._length), constant_values=padding
            )
            self._write_batch()

    def _write_batch(self) -> None:
        token_ids, self._ids = np.split(self._ids, [self._batch_tokens])
        attention_mask = np.zeros(len(token_ids), bool)
        attention_mask[: self.n_tokens - self._written] = True
        doc_ends = (
            self._documents.field("start").to_numpy()
            + self._documents.field("n_tokens").to_numpy()
        )
        list_offsets = np.searchsorted(
            doc_ends,
            self._written + np.arange(0, len(token_ids) + 1, self._length),
            "right",
        )
        sequence_columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (token_ids, attention_mask)
        ]
        documents = list_column(self._documents[: list_offsets[-1]], list_offsets)
        self._sink.write_batch(
            pa.record_batch([*sequence_columns, documents], schema=self._schema)
        )
        self._documents, self._written = self._documents[
            list_offsets[-1] :
        ], self._written + len(token_ids)
