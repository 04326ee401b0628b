"""Encode texts as token ids using a public tokenizer file.

The tokenizer spends nearly all its time on repeated words. Texts are therefore split at boundaries that no token
can span, each worker encodes and caches every distinct segment once, and the resulting ids are concatenated.
"""

import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gantrywatch.llm.arrays import as_numpy, binary_column, flatten_bytes
from gantrywatch.llm.texts import (
    WorkerSingleton,
    TextBlock,
    WordCache,
    iter_text_blocks,
)

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each block is matched against the whole segment cache, so small blocks are inefficient.
ENCODED_BLOCK_BYTES = 8 << 20

# Bytes that are whitespace or may start a multi-byte whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# Latin, Greek and Cyrillic letters, which tokenizers normalize character by character.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))

# Synthetic text covering every kind of split point. If splitting changes its encoding, fall back to whole texts.
_PROBE_TEXT = "It's a test,  isn't it?\n\nYes.\nNo: 12 345\t\n x \u00a0y e\u0301 \u0301z ΟΔΟΣ. 路 口!  \n"


def get_vocabulary_path(name: str) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(os.environ["TOKENIZER_DIR"]) / name


def create_worker_encoder(
    spark: SparkSession, tokenizer_file: str | Path, end_id: int
) -> WorkerSingleton:
    """Create a per-worker ``Encoder``. The tokenizer file only needs to exist on the driver."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self.id_limit = max(self._tokenizer.get_vocab_size(), end_id + 1)

        # Never split inside a special token, or just before one, where it would change how whitespace is encoded.
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation).difference(*special_tokens)
        excluded_bytes = _WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in special_tokens
        )
        self._opens_word = bytes(byte not in excluded_bytes for byte in range(256))
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))
        self._spelling = self._model_spelling()
        self._is_plain = re.compile(
            f" ?[a{''.join(map(chr, self._spelling)).strip()}]+"
        ).fullmatch
        self._memo = WordCache(lambda segments: _encode_texts(segments, self._part_ids))

        probe = next(
            iter_text_blocks(
                [
                    pa.record_batch(
                        {
                            "text": [
                                _PROBE_TEXT,
                                *(f"a\n\n{token} b" for token in special_tokens),
                            ]
                        }
                    )
                ]
            )
        )
        self._cuts_are_safe = self._encode_cut(probe).equals(
            _encode_texts(probe.rows["text"], self._ids)
        )

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of a block's texts and the offsets of each text."""
        encoded = (
            self._encode_cut(block)
            if self._cuts_are_safe
            else _encode_texts(block.rows["text"], self._ids)
        )
        data, offsets = flatten_bytes(encoded)
        offsets //= TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _encode_cut(self, block: TextBlock) -> pa.Array:
        split_points = self._cuts(block)
        cached_ids, indices = self._memo.lookup(binary_column(block.data, split_points))
        ids, offsets = flatten_bytes(cached_ids.take(indices))
        return binary_column(ids, offsets[np.searchsorted(split_points, block.bounds)])

    def _cuts(self, block: TextBlock) -> np.ndarray:
        """Split before a space or around a newline that precedes a word, and between a letter and punctuation."""
        data, raw = block.data, block.data.tobytes()
        starts_word, is_punct = (
            np.frombuffer(raw.translate(table), bool)
            for table in (self._opens_word, self._is_mark)
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[block.bounds] = True
        # A text's first word does not count as following the previous text's trailing whitespace.
        word_follows = starts_word[1:] & ~is_split[1:-1]
        line_breaks = (data[:-1] == ord("\n")) & word_follows
        # Match A to Z in either case, and the second byte of À to ÿ except × and ÷.
        ends_letter = (data | 0x20) - ord("a") < 26
        ends_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
        is_split[:-2] |= line_breaks | (data[:-1] == ord(" ")) & word_follows
        is_split[1:-1] |= line_breaks | ends_letter[:-1] & is_punct[1:]
        return np.flatnonzero(is_split)

    def _model_spelling(self) -> dict[int, str]:
        """Map a leading space and each plain letter to its form after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for char in f" {_PLAIN_LETTERS}" if pre_tokenizer else "":
            sample = f"{char}a"
            words = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(sample) if normalizer else sample
            )
            if len(words) == 1:
                char_map[ord(char)] = words[0][0][:-1]
        return char_map

    def _part_ids(self, segment: str) -> list[int]:
        """Encode a segment. Plain words skip preprocessing, whose offset tracking makes it 3x the model's cost."""
        if self._is_plain(segment):
            return [
                token.id for token in self._tokenize(segment.translate(self._spelling))
            ]
        return self._ids(segment)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _encode_texts(texts: pa.Array, encode_fn: Callable[[str], list[int]]) -> pa.Array:
    """Encode each text and return the token ids as a binary column."""
    encoded = (
        array("I", encode_fn(text.decode(errors="replace"))).tobytes()
        for text in as_numpy(texts.cast(pa.binary()))
    )
    return pa.array(encoded, pa.binary())
