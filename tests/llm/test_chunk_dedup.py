from itertools import groupby, pairwise

import numpy as np

from gantrywatch.llm.chunk_dedup import (
    FORCED_CUT_HORIZONS,
    GEAR,
    HORIZON,
    MIN_PASSAGE_BYTES,
    find_chunk_offsets,
    dedup_chunks,
    gear_hashes,
)
from tests.llm.corpora import make_text_block, documents, make_edge_case_rows, prose
from tests.rows import sort_rows, listed


def split_chunks(*texts: str) -> list[str]:
    block = make_text_block(*texts)
    offsets = find_chunk_offsets(block).tolist()
    return [
        block.data[start:end].tobytes().decode()
        for start, end in zip(offsets, offsets[1:])
    ]


def reference_chunks(text: str) -> list[str]:
    """Chunk byte by byte, cutting at each strict gear hash minimum within the horizon and splitting long chunks."""
    data, state, hashes = text.encode(), 0, [None]
    for byte, next_byte in zip(data, data[1:]):
        state = (2 * state + int(GEAR[byte])) % 2**16
        hashes.append(2**16 if 0x80 <= next_byte < 0xC0 else state // 2)
    minima = [
        pos
        for pos in range(HORIZON + 16, len(data) - HORIZON)
        if hashes[pos]
        < min(hashes[pos - HORIZON : pos] + hashes[pos + 1 : pos + HORIZON + 1])
    ]
    offsets, spacing = [], FORCED_CUT_HORIZONS * HORIZON
    for start, end in pairwise([0, *minima, len(data)] if data else []):
        forced_cuts = range(start + spacing, end, spacing)
        offsets += [
            start,
            *(
                min(range(pos, pos - HORIZON, -1), key=hashes.__getitem__)
                for pos in forced_cuts
            ),
        ]
    return [data[start:end].decode() for start, end in pairwise([*offsets, len(data)])]


def brute_force(rows):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        flagged_chunks = []
        for chunk in reference_chunks(text or ""):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        yield doc_id, "".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run.encode()) < MIN_PASSAGE_BYTES
        )


def test_unrolled_hash_matches_rolling_hash():
    data = prose(1, 50).encode()
    state = 0
    expected = []
    for byte in data:
        state = (2 * state + int(GEAR[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunking_is_lossless_and_independent_of_adjacent_texts():
    texts = [prose(1, 300), "", "é", "路口" * 500, prose(2, 300), "a" * 1000]
    assert split_chunks(*texts) == [
        chunk for text in texts for chunk in split_chunks(text)
    ]
    assert "".join(split_chunks(*texts)) == "".join(texts)
    assert (
        max(len(chunk.encode()) for chunk in split_chunks(*texts))
        <= (FORCED_CUT_HORIZONS + 1) * HORIZON
    )


def test_insertion_changes_only_adjacent_chunks():
    text = prose(1, 2000)
    assert (
        len(
            set(split_chunks(f"{text[:3000]}INSERTED{text[3000:]}"))
            - set(split_chunks(text))
        )
        <= 3
    )


def test_repeated_word_yields_few_distinct_chunks():
    assert len(set(split_chunks("onoure " * 500))) <= 4


def test_removes_later_duplicate_passages_and_preserves_clean_documents(spark):
    originals = [
        (n, f"{prose(n, 80)} {prose(f'passage {n}', 52)} {prose(500 + n, 30)}")
        for n in range(60)
    ]
    duplicates = [
        (
            100 + n,
            f"{prose(100 + n, n)} {prose(f'passage {n}', 52)} {prose(200 + n, 9)}",
        )
        for n in range(60)
    ]
    short_overlaps = [
        (
            300 + n,
            f"{prose(300 + n, 40)} {prose('common line', 14)} {prose(400 + n, 40)}",
        )
        for n in range(9)
    ]
    rows = [*duplicates, *originals, *short_overlaps, *make_edge_case_rows()]
    result = listed(dedup_chunks(documents(spark, rows)), "doc_id", "text", "n_removed")
    assert [row[:2] for row in result] == sort_rows(brute_force(rows))
    assert {row[0] for row in result if row[2]} == {*range(100, 160), 905, 906, 907}


def test_empty_input_returns_no_rows(spark):
    assert not dedup_chunks(documents(spark, [])).collect()
