"""Task-local alignment of two tokenizations of the same texts into token groups and the links within each group."""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gantrywatch.llm.arrays import (
    as_numpy,
    binary_column,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
)
from gantrywatch.llm.texts import SPACE, TextBlock, WordCache
from gantrywatch.llm.tokenizing import TOKEN_ID_DTYPE, Encoder

ID_BITS = 20

# Bytes that byte-level vocabularies map to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The symbol SentencePiece uses for a space.
_SPACE_MARKER = "▁"

_LINK_BATCH_SIZE = 1 << 20


class Tokens(NamedTuple):
    """Concatenated token ids and the offsets that split them into segments (texts or groups)."""

    ids: np.ndarray
    bounds: np.ndarray

    def only(self, mask: np.ndarray) -> "Tokens":
        """Keep the tokens of the segments selected by ``mask``. The other segments become empty."""
        sizes = np.diff(self.bounds)
        return (
            self
            if mask.all()
            else Tokens(
                self.ids[np.repeat(mask, sizes)], sizes_to_offsets(sizes * mask)
            )
        )

    def between(self, segments: slice) -> "Tokens":
        """Return a contiguous slice of segments, with offsets rebased to zero."""
        offsets = self.bounds[segments.start : segments.stop + 1]
        return Tokens(self.ids[offsets[0] : offsets[-1]], offsets - offsets[0])


class ByteLevelTokenizer:
    """A byte-level tokenizer from the ``tokenizers`` library that treats special tokens as plain text."""

    def __init__(self, tokenizer_json: str):
        config = {**json.loads(tokenizer_json), "added_tokens": []}
        self._encoder = Encoder(json.dumps(config), end_id=0)
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, 0x100))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        token_bytes = (
            id_to_token.get(i, "").translate(byte_decoder).encode("latin-1")
            for i in range(max(id_to_token) + 1)
        )
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, block: TextBlock) -> Tokens:
        """Tokenize texts that are already prefixed with a space."""
        ids, offsets = self._encoder.encode(block)
        return Tokens(
            np.delete(ids, offsets[1:] - 1), offsets - np.arange(len(offsets))
        )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer that caches the ids of each distinct word. The model adds the prefix space itself."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            self._model.id_to_piece(token_id)
            for token_id in range(self._model.get_piece_size())
        ]
        self.spellings = pa.array(
            map(self._spelling, range(len(pieces)), pieces), pa.binary()
        )
        keeps_spaces = self._model.normalize("a  b ") == " a  b ".replace(
            " ", _SPACE_MARKER
        )
        self._words_stand_alone = keeps_spaces and not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self._memo = WordCache(self._encode_each, limit_bytes=32 << 20)

    def encode(self, block: TextBlock) -> Tokens:
        """Tokenize texts that are already prefixed with a space."""
        is_word_start = np.zeros(len(block.data) + 1, bool)
        if self._words_stand_alone:
            is_space = block.data == SPACE
            is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
            is_word_start[block.bounds[1:] - 1] = False
        is_word_start[block.bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        cached_ids, indices = self._memo.lookup(binary_column(block.data, word_offsets))
        ids, offsets = flatten_bytes(cached_ids.take(indices))
        return Tokens(
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, block.bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = [word[1:].decode(errors="replace") for word in as_numpy(words)]
        ids, offsets = flatten_lists(
            pa.array(self._model.encode(texts, num_threads=1), pa.list_(pa.uint32()))
        )
        return binary_column(as_numpy(ids), offsets)

    def _spelling(self, token_id: int, piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if self._model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )


class Links(NamedTuple):
    """Linked token id pairs, each packed into one integer, with their text index and occurrence count (``times``)."""

    pairs: np.ndarray
    texts: np.ndarray
    times: np.ndarray


class Alignment(NamedTuple):
    """Both tokenizers' tokens split into aligned groups, and the group offsets of each text."""

    a: Tokens
    b: Tokens
    bounds: np.ndarray

    def sizes(self) -> dict[str, np.ndarray]:
        """Return per-text counts of each tokenizer's tokens, of groups and of links."""
        link_offsets = sizes_to_offsets(np.diff(self.a.bounds) * np.diff(self.b.bounds))
        totals = {
            "n_a": self.a.bounds,
            "n_b": self.b.bounds,
            "n_groups": np.arange(len(link_offsets)),
            "n_links": link_offsets,
        }
        return {name: np.diff(total[self.bounds]) for name, total in totals.items()}

    def links(self) -> Iterator[Links]:
        """Yield all links in batches. Duplicate ids in a group are aggregated to avoid quadratic cost on long runs."""
        (a, a_counts), (b, b_counts) = _count_ids_per_group(
            self.a
        ), _count_ids_per_group(self.b)
        group_indices = parent_indices(a.bounds)
        text_indices = parent_indices(a.bounds[self.bounds])
        fan_out = np.diff(b.bounds)[group_indices]
        for batch in batch_slices(fan_out, _LINK_BATCH_SIZE):
            a_idx = np.repeat(np.arange(batch.start, batch.stop), fan_out[batch])
            b_idx = concat_ranges(b.bounds[group_indices[batch]], fan_out[batch])
            yield Links(
                a.ids[a_idx] << ID_BITS | b.ids[b_idx],
                text_indices[a_idx],
                a_counts[a_idx] * b_counts[b_idx],
            )


class Aligner:
    """Encodes texts with both tokenizers and splits the tokens into groups at shared byte boundaries."""

    def __init__(self, byte_level_json: str, sentencepiece_model: bytes):
        self._sides = ByteLevelTokenizer(byte_level_json), SentencePieceTokenizer(
            sentencepiece_model
        )
        self._id_limit = max(len(tokenizer.spellings) for tokenizer in self._sides)
        if self._id_limit > 1 << ID_BITS:
            raise ValueError(
                f"A vocabulary may have {1 << ID_BITS} entries, not {self._id_limit}."
            )
        self._numerals = pa.array(
            f"{token_id}{sep}"
            for sep in (",", "|", ";", "")
            for token_id in range(self._id_limit)
        )

    def align(
        self, block: TextBlock, part_bytes: int = 1 << 19
    ) -> Iterator[tuple[slice, Alignment]]:
        """Align a block's texts in batches. A text that does not round-trip through both tokenizers gets no tokens."""
        data = np.insert(block.data, block.bounds[:-1], SPACE)
        offsets = block.bounds + np.arange(len(block.bounds))
        texts = binary_column(data, offsets)
        encoded = [
            tokenizer.encode(TextBlock(pa.record_batch({"text": texts}), data, offsets))
            for tokenizer in self._sides
        ]
        for batch in batch_slices(np.diff(offsets), part_bytes):
            yield batch, self._grouped(
                texts[batch], [tokens.between(batch) for tokens in encoded]
            )

    def written(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        a, b, text_offsets = alignment
        group_offsets = a.bounds + b.bounds
        from_b = np.repeat(
            np.tile([False, True], len(group_offsets) - 1),
            np.column_stack([np.diff(a.bounds), np.diff(b.bounds)]).ravel(),
        )
        indices = np.empty(len(from_b), np.int32)
        indices[~from_b], indices[from_b] = a.ids, b.ids
        indices[a.bounds[1:] + b.bounds[:-1] - 1] += self._id_limit
        indices[group_offsets[1:] - 1] += 2 * self._id_limit
        indices[
            group_offsets[text_offsets[1:][np.diff(text_offsets) > 0]] - 1
        ] += self._id_limit
        data, byte_offsets = flatten_bytes(self._numerals.take(indices))
        return binary_column(data, byte_offsets[group_offsets[text_offsets]]).view(
            pa.string()
        )

    def _grouped(self, texts: pa.Array, encoded: list[Tokens]) -> Alignment:
        is_alignable = as_numpy(pc.binary_length(texts)) > 1
        for tokenizer, tokens in zip(self._sides, encoded):
            data, byte_offsets = flatten_bytes(tokenizer.spellings.take(tokens.ids))
            is_alignable &= as_numpy(
                pc.equal(binary_column(data, byte_offsets[tokens.bounds]), texts)
            )
        a, b = (tokens.only(is_alignable) for tokens in encoded)
        a_ends, b_ends = (
            sizes_to_offsets(
                as_numpy(pc.binary_length(tokenizer.spellings))[tokens.ids]
            )
            for tokenizer, tokens in zip(self._sides, (a, b))
        )
        boundary_counts = np.zeros(a_ends[-1] + 1, np.uint8)
        boundary_counts[a_ends] = 1
        boundary_counts[b_ends] += 1
        a_splits = np.flatnonzero(boundary_counts[a_ends] == 2)
        b_splits = np.flatnonzero(boundary_counts[b_ends] == 2)
        return Alignment(
            Tokens(a.ids, a_splits),
            Tokens(b.ids, b_splits),
            np.searchsorted(a_splits, a.bounds),
        )


def _count_ids_per_group(tokens: Tokens) -> tuple[Tokens, np.ndarray]:
    """Return each group's distinct ids and their occurrence counts."""
    keys = np.sort(parent_indices(tokens.bounds) << ID_BITS | tokens.ids)
    runs = run_offsets(keys)
    distinct_keys = keys[runs[:-1]]
    sizes = np.bincount(distinct_keys >> ID_BITS, minlength=len(tokens.bounds) - 1)
    return Tokens(distinct_keys & (1 << ID_BITS) - 1, sizes_to_offsets(sizes)), np.diff(
        runs
    )
