"""Executor-side helpers for processing text in blocks and splitting it into words."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gantrywatch.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    flatten_bytes,
    batch_slices,
)

SPACE = 0x20
BLOCK_BYTES = 4 << 20

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


class TextBlock(NamedTuple):
    """A batch of rows, the concatenated UTF-8 bytes of their ``text`` column, and the byte offsets of the texts."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row whose text contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split a task's input into evenly sized blocks of whole texts, so memory use is independent of batch size."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        num_blocks = max(1, round(len(data) / block_bytes))
        for row_slice in batch_slices(np.diff(offsets), len(data) // num_blocks + 1):
            block_offsets = offsets[row_slice.start : row_slice.stop + 1]
            yield TextBlock(
                batch[row_slice],
                data[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0],
            )
            # Workers are reused across tasks, and the allocators would otherwise retain the block's memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()


class Words(NamedTuple):
    """A block's words, the byte position of each in the block, and the offsets of the texts in the word array."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


class WordSplitter:
    """Splits text into words on a set of ASCII separator characters, lowercasing only A to Z."""

    def __init__(self, is_separator: Callable[[bytes], bool]):
        separators = [code for code in range(128) if is_separator(bytes([code]))]
        self._folding = bytes(
            SPACE if code in separators else code for code in range(256)
        ).lower()
        self._pattern = "[^" + "".join(f"\\x{code:02x}" for code in separators) + "]+"

    def column(self, text: Column) -> Column:
        """Split a text column into an array column of words."""
        return F.regexp_extract_all(
            F.translate(text, _ALPHABET.upper(), _ALPHABET), F.lit(self._pattern), 0
        )

    def split(self, block: TextBlock) -> Words:
        """Split every text in a block into words."""
        normalized = block.data.tobytes().translate(self._folding)
        is_word_byte = np.frombuffer(normalized, np.uint8) != SPACE
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[block.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        values = binary_column(
            word_bytes, sizes_to_offsets(inclusive_ends - starts + 1)
        )
        return Words(values, starts, np.searchsorted(starts, block.bounds))

    def encode(self, block: TextBlock) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode a block's words, returning the dictionary, the indices and the offsets of the texts."""
        values, _, offsets = self.split(block)
        encoded = values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), offsets


WHITESPACE_SPLITTER = WordSplitter(bytes.isspace)
ALPHANUMERIC_SPLITTER = WordSplitter(lambda character: not character.isalnum())
LETTER_SPLITTER = WordSplitter(lambda character: not character.isalpha())


class WordCache:
    """Memoizes a computation per distinct word. The cache is cleared when it exceeds ``limit_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._forget()

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all cached values and each word's index into them, computing any that are missing."""
        if not len(words):
            return self._values, np.empty(0, np.int32)
        if self._words.nbytes + self._values.nbytes > self._limit_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values, cache_indices[encoded.indices.to_numpy()]

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._values = self._compute(self._words)


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be of a fixed size, such as a vocabulary or a model.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]
