"""Fuzzy matching of short license notices that tolerates typos and OCR errors.

Texts and notices are normalized to lowercase words separated by single spaces. A notice that allows ``k`` edits is
split into ``k + 1`` seeds, at least one of which must appear unchanged in any match. An Aho-Corasick automaton finds
all seeds in a single pass, and the ``regex`` library's fuzzy matching checks only the few bytes around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gantrywatch.llm.arrays import flatten_bytes
from gantrywatch.llm.tables import get_column_type, text_or_empty
from gantrywatch.llm.texts import ALPHANUMERIC_SPLITTER, TextBlock, iter_text_blocks


class LicenseNotice(NamedTuple):
    """A ``phrase`` that identifies a license, written as lowercase words separated by single spaces.

    A match may differ from it by up to ``max_edits`` byte insertions, deletions or substitutions. It must contain the
    ``decisive`` words exactly, since a single edit to one of them could indicate a different license.
    """

    label: str
    phrase: str
    max_edits: int = 0
    decisive: tuple[str, ...] = ()


# License labels for common SPDX identifiers, keyed by the identifier's leading words.
_SPDX_LABELS = {
    "agpl": "agpl",
    "apache 2": "apache-2",
    "bsd": "bsd",
    "bsl 1": "boost",
    "cc0": "public-domain",
    "epl": "epl",
    "gpl 2": "gpl-2",
    "gpl 3": "gpl-3",
    "isc": "isc",
    "lgpl": "lgpl",
    "mit": "mit",
    "mpl 2": "mpl-2",
    "unlicense": "public-domain",
    "zlib": "zlib",
}
_GPL_HEADER = "gnu general public license as published by the free software foundation"

# Standard phrases that identify common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, ("mit",)),
    LicenseNotice(
        "mit", "free of charge to any person obtaining a copy of this software", 4
    ),
    LicenseNotice("apache-2", "apache license version 2", 2, ("2",)),
    LicenseNotice("boost", "boost software license", 2, ("boost",)),
    LicenseNotice(
        "boost", "to any person or organization obtaining a copy of the software", 4
    ),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice(
        "isc", "distribute this software for any purpose with or without fee", 4
    ),
    LicenseNotice("mpl-2", "mozilla public license version 2", 3, ("2",)),
    LicenseNotice("mpl-2", "mozilla public license v 2", 2, ("2",)),
    LicenseNotice("gpl-2", "gnu general public license version 2", 3, ("2",)),
    LicenseNotice("gpl-2", f"{_GPL_HEADER} either version 2", 4, ("gnu", "2")),
    LicenseNotice("gpl-2", f"{_GPL_HEADER} version 2", 4, ("gnu", "2")),
    LicenseNotice("gpl-3", "gnu general public license version 3", 3, ("3",)),
    LicenseNotice("gpl-3", f"{_GPL_HEADER} either version 3", 4, ("gnu", "3")),
    LicenseNotice("gpl-3", f"{_GPL_HEADER} version 3", 4, ("gnu", "3")),
    LicenseNotice("lgpl", "gnu lesser general public license", 2),
    LicenseNotice("lgpl", "gnu library general public license", 2),
    LicenseNotice("agpl", "gnu affero general public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 2),
    LicenseNotice("cc-by", "creative commons attribution 3", 3, ("3",)),
    LicenseNotice("cc-by", "creative commons attribution 4", 3, ("4",)),
    LicenseNotice("cc-by", "cc by 4 0"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "creative commons attribution noderivatives", 3),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("public-domain", "cc0 1 0 universal", 1, ("cc0",)),
    LicenseNotice("all-rights-reserved", "all rights reserved", 1),
    *(
        LicenseNotice(label, f"spdx license identifier {name}", 2, tuple(name.split()))
        for name, label in _SPDX_LABELS.items()
    ),
)

_POSITION_FIELDS = ("first_word", "last_word", "start", "end")
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        **dict.fromkeys(_POSITION_FIELDS, pa.int64()),
    }
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, license ``matches``, their distinct sorted ``labels`` and a ``score``.

    Each match has a ``label``, ``phrase`` and number of ``edits``, zero-based ``first_word`` and ``last_word`` indices,
    and ``start`` and ``end`` UTF-8 byte offsets. Matches align with word boundaries. All exact matches are reported. A
    fuzzy match is suppressed by an overlapping match of the same notice with fewer edits or, on a tie, an earlier
    start. The score is the unedited fraction of the best match's phrase, or 0 if there is no match.

    Null and empty texts have no words, and long texts are not truncated. Each row is scanned independently, even if
    its id is null or duplicated. Other columns are ignored, and empty input returns an empty result.
    """
    if not notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "There must be notices, and each must be longer than the edits that it allows."
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices)
        return (_scan_block(block, matcher) for block in iter_text_blocks(batches))

    texts = docs.select("doc_id", text_or_empty())
    schema = f"doc_id {get_column_type(texts, 'doc_id')}, n_words long, matches array<{from_arrow_type(_MATCH_TYPE).simpleString()}>"
    similarities = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.octet_length(match["phrase"])
    )
    return texts.mapInArrow(scan_partition, schema).select(
        "*",
        F.sort_array(F.array_distinct("matches.label")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


class NoticeMatcher:
    """Finds license notices in lines of space-separated words, where each character represents one UTF-8 byte."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = list(dict.fromkeys(notices))
        self._phrases = [_utf8_as_latin1(notice.phrase) for notice in self._notices]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(self._notices, self._phrases)
        ):
            seed_offsets = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in zip(seed_offsets, seed_offsets[1:]):
                seeds[phrase[start:end]].append((notice_idx, end))
            edit_limits = range(notice.max_edits + 1)
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                    for edits in edit_limits
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, LicenseNotice, int]]:
        """Return ``(start, end, notice, edits)`` for each match, sorted by position."""
        candidates = {
            (notice_idx, end_idx + 1 - seed_end)
            for end_idx, postings in self._seeds.iter(text)
            for notice_idx, seed_end in postings
        }
        verified = {
            (*match, notice_idx)
            for notice_idx, position in candidates
            for match in self._verify(text, notice_idx, position)
        }
        results, covered = [], defaultdict(set)
        for edits, start, end, notice_idx in sorted(verified):
            if not edits or covered[notice_idx].isdisjoint(range(start, end)):
                covered[notice_idx].update(range(start, end))
                results.append((start, end, self._notices[notice_idx], edits))
        return sorted(results)

    def _verify(
        self, text: str, notice_idx: int, expected_start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, end)`` for each word-aligned span near ``expected_start`` that matches the notice."""
        notice = self._notices[notice_idx]
        patterns = self._patterns[notice_idx]
        max_edits = notice.max_edits
        expected_end = expected_start + len(self._phrases[notice_idx])
        starts = range(
            max(0, expected_start - max_edits),
            min(len(text), expected_start + max_edits + 1),
        )
        ends = range(
            max(1, expected_end - max_edits),
            min(len(text), expected_end + max_edits) + 1,
        )
        for start in (
            start for start in starts if start == 0 or text[start - 1] == " "
        ):
            for end in (end for end in ends if end == len(text) or text[end] == " "):
                span = text[start:end]
                if set(map(_utf8_as_latin1, notice.decisive)) <= set(
                    span.split(" ")
                ) and patterns[-1].fullmatch(span):
                    yield next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(span)
                    ), start, end


def _utf8_as_latin1(text: str) -> str:
    return text.encode().decode("latin-1")


def _scan_block(block: TextBlock, matcher: NoticeMatcher) -> pa.RecordBatch:
    words = ALPHANUMERIC_SPLITTER.split(block)
    normalized, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    lines = normalized.tobytes().decode("latin-1")
    line_offsets = word_offsets[words.bounds].tolist()
    matches = [[] for _ in range(len(block.rows))]
    for row, (line_start, line_end) in enumerate(zip(line_offsets, line_offsets[1:])):
        for start, end, notice, edits in matcher.matches(
            lines[line_start:line_end].rstrip(" ")
        ):
            first, last = (
                np.searchsorted(
                    word_offsets, [line_start + start, line_start + end], "right"
                )
                - 1
            )
            word_span = np.array([first, last]) - words.bounds[row]
            byte_span = (
                words.starts[[first, last]]
                + [0, line_start + end - word_offsets[last]]
                - block.bounds[row]
            )
            matches[row].append(
                (notice.label, notice.phrase, edits, *word_span, *byte_span)
            )
    columns = {"doc_id": block.rows["doc_id"], "n_words": np.diff(words.bounds)}
    return pa.record_batch(
        {**columns, "matches": pa.array(matches, pa.list_(_MATCH_TYPE))}
    )
