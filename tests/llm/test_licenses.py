"""The license notices in these tests are synthetic and intentionally misspelt."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gantrywatch.llm.licenses import LicenseNotice, NoticeMatcher, scan_licenses
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.rows import listed


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", min_size=1, max_size=4), max_size=9), st.integers(0, 2))
def test_seed_matching_finds_all_word_spans_within_edit_distance(words, edits):
    notice = LicenseNotice("x", "abb ab abb", edits)
    text = " ".join(words)
    starts = [len(" ".join([*words[:n], ""])) for n in range(len(words))]
    spans = [
        (start, offset + len(word))
        for start in starts
        for offset, word in zip(starts, words)
        if offset >= start
    ]
    expected = []
    for distance, start, end in sorted(
        (edit_distance(text[a:b], notice.phrase), a, b) for a, b in spans
    ):
        if (
            distance == 0
            or distance <= edits
            and all(end <= match[0] or match[1] <= start for match in expected)
        ):
            expected.append((start, end, notice, distance))
    assert NoticeMatcher([notice]).matches(text) == sorted(expected)


def test_notices_are_labelled_scored_and_located(spark):
    texts = {
        1: "Café code, released Under the MIT\n  License. Also CC BY-NC.",
        2: f"{prose(1, 50_000)} Apachee Licnse, Version 2.0",
        3: "Apache License, Version 1.1; under the MPL license; acc by nc; cc by ncx; under the",
        4: "MIT license",
    }
    results = scan_licenses(
        documents(spark, [*texts.items(), *make_edge_case_rows()])
    ).collect()
    matched_docs = {row.doc_id: row for row in results if row.matches}
    assert len(results) == len(texts) + len(make_edge_case_rows())
    assert {
        doc_id: (row.labels, row.score) for doc_id, row in matched_docs.items()
    } == {
        1: (["cc-by-nc", "mit"], 1.0),
        2: (["apache-2"], 1 - 2 / 24),
    }
    match_spans = [
        (
            match.first_word,
            match.last_word,
            match.edits,
            texts[doc_id].encode()[match.start : match.end].decode(),
        )
        for doc_id in (1, 2)
        for match in matched_docs[doc_id].matches
    ]
    assert match_spans == [
        (3, 6, 0, "Under the MIT\n  License"),
        (8, 10, 0, "CC BY-NC"),
        (50_000, 50_003, 2, "Apachee Licnse, Version 2"),
    ]
    assert [
        (row.n_words, row.score) for row in results if row.doc_id in (900, 901, 903)
    ] == [(0, 0), (0, 0), (2, 0)]


def test_classifies_standard_headers_and_ignores_ordinary_text(spark):
    gpl_clause = "General Public License as published by the Free Software Foundation, either version"
    grant_clause = "Permission is hereby granted, free of charge, to any person"
    cases = {
        f"under the terms of the GNU {gpl_clause} 3 of the License, or any later version": [
            "gpl-3"
        ],
        f"under the terms of the GNU {gpl_clause.replace('Softw', 'Sofw')} 2 of the License": [
            "gpl-2"
        ],
        f"under the terms of the GNU Lesser {gpl_clause} 3 of the License": ["lgpl"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "// SPDX-License-Identifier: LGPL-2.1-only": ["lgpl"],
        "# SPDX-Licence-Identifier: BSD-3-Clause": ["bsd"],
        f"{grant_clause} obtaining a copy of this software and": ["mit"],
        f"{grant_clause} or organization obtaining a copy of the software and": [
            "boost"
        ],
        "(c) 2024. All right reserved.": ["all-rights-reserved"],
        "We have all flights reserved for Monday.": [],
    }
    actual = listed(
        scan_licenses(documents(spark, enumerate(cases))), "doc_id", "labels"
    )
    assert actual == list(enumerate(cases.values()))


def test_empty_input(spark):
    assert not listed(scan_licenses(documents(spark, [])))
