from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchvoice.llm import license_notices, licenses, queries
from branchvoice.llm.license_notices import NOTICES
from branchvoice.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_records,
    make_document,
    with_conflicting_columns,
)

TEMPLATES = [licenses.Template.of(*notice, 0.8) for notice in NOTICES]
LICENSE_BY_LINE = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def names(text):
    return [notice[0] for notice in licenses.find_notices(text, TEMPLATES)]


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        subsequence
        for size in range(9)
        for subsequence in combinations(values, size)
        if list(subsequence) == sorted(subsequence)
    ]
    assert tuple(actual) in increasing and len(actual) == len(increasing[-1])


@settings(deadline=None)
@given(st.text("abcde", max_size=20), st.text("abcde", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_repeated_words_are_aligned_between_unique_anchors():
    text = "A x the y B x the y C".split()
    template = "A the B the C".split()
    assert align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


@pytest.mark.parametrize("name, wording", [notice[:2] for notice in NOTICES])
def test_distinguishes_similar_notices_even_when_repeated(name, wording):
    assert names(
        f"{generate_text(1, 30)} {wording}\n{wording.upper()} {generate_text(2, 30)}"
    ) == [name, name]


def test_edited_notice_reports_span_and_partial_coverage():
    notice = (
        "Redistribution and use in source and also binary forms, with or without changes, are permitted provided that "
        "the conditions are met"
    )
    assert licenses.find_notices(f"😀 İ {notice}.", TEMPLATES) == [
        ("LicenseRef-BSD", 4, 4 + len(notice), 19 / 186)
    ]


@pytest.mark.parametrize(
    "name, notice",
    [
        ("MIT", "under the terms of the MIT License"),
        ("MIT", "under the MIT (Expat) License"),
        ("CC0-1.0", "under the CC0 1.0"),
    ],
)
def test_short_notices_tolerate_inserted_words(name, notice):
    assert licenses.find_notices(f"Distributed {notice}. See the file", TEMPLATES) == [
        (name, 12, 12 + len(notice), 1)
    ]
    assert names(f"{notice} {notice}") == [name, name]


@pytest.mark.parametrize(
    "name, third",
    [("BSD-2-Clause", ""), ("BSD-3-Clause", license_notices.BSD_ENDORSEMENT)],
)
def test_distinguishes_bsd_variants_with_or_without_opening(name, third):
    opening = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    )
    body = (
        f"{license_notices.BSD_CONDITIONS}\n{third}\n{license_notices.BSD_DISCLAIMER}"
    )
    assert licenses.find_notices(f"{opening} {body}", TEMPLATES) == [
        (name, 0, len(opening) + len(body), 1)
    ]
    # The company name is fictional.
    assert names(body.replace("the copyright holder", "Zembly Works")) == [name]


@pytest.mark.parametrize("name", license_notices.LICENSE_BODIES)
def test_opening_and_body_coverage_sum_to_full_coverage(name):
    opening = next(
        wording
        for license_name, wording, _ in license_notices.STANDARD_TEXTS
        if license_name == name
    )
    body = license_notices.LICENSE_BODIES[name]
    [opening_match], [body_match], [full_match] = (
        licenses.find_notices(text, TEMPLATES)
        for text in (opening, body, f"{opening} {body}")
    )
    assert opening_match[0] == body_match[0] == full_match[0] == name
    assert full_match[3] == 1 == pytest.approx(opening_match[3] + body_match[3])


def test_detects_spdx_identifiers():
    header = "// SPDX-License-Identifier: GPL-2.0-only\nint main;\n# SPDX-License-Identifier: BSD-3-Clause"
    assert names(header) == ["GPL-2.0", "BSD-3-Clause"]
    assert names("SPDX-License-Identifier: Zlib, as written by a student at MIT") == []


def test_ignores_mentions_and_scattered_words():
    assert names("She studied at MIT. Released under the Zlib License.") == []
    assert (
        names(
            f"all {generate_text(1, 9)} rights {generate_text(2, 9)} reserved. Reserved rights: all"
        )
        == []
    )
    assert names("under the GNU General Public License, version 7") == []


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    records = [
        *edge_case_documents(),
        make_document(1, generate_text(1, 50_000) + " All rights reserved."),
    ]
    actual = licenses.detect_licenses(
        with_conflicting_columns(make_documents_df(spark, records))
    ).collect()
    assert len(actual) == len(records)
    assert [(row.doc_id, row.notices[0].end) for row in actual if row.notices] == [
        (1, records[-1]["n_chars"] - 1)
    ]
    assert licenses.detect_licenses(make_documents_df(spark, [])).count() == 0


def test_query_detects_license_lines_without_false_positives(spark, medium_dir):
    actual = sorted(queries.scan_licenses(spark, medium_dir).collect())
    assert any(row.license for row in actual)
    for row, original in zip(actual, read_records(medium_dir), strict=True):
        expected_licenses = {
            name for line, name in LICENSE_BY_LINE.items() if line in original["text"]
        }
        assert expected_licenses <= {
            span.split(":")[0] for span in row.spans.split(",")
        }
        assert (row.license is None) == (row.n_notices == 0) == (row.coverage == 0)
        assert not row.license or any(
            word in original["text"].lower() for word in ("licen", "reserved")
        )
