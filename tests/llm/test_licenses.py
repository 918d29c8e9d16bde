import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import documents, listed, get_executed_plan, generate_text
from wickwork.llm.license_rules import SIGNATURES, parse_signatures
from wickwork.llm.licenses import scan_licenses

LICENSE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache", "apache-2.0"],
    "GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl",
        "gpl-2.0",
    ],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3": ["agpl-3.0", "gpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Photo: CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "CC BY-NC-SA for text, CC BY-NC for images": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "It is under the GPLv3.": ["gpl-3.0"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Submit license forms, mit Milch, to the apache tribe": [],
    "émit license and mit licenses": [],
}


def test_assigns_most_specific_license_labels(spark):
    rows = scan_licenses(documents(spark, LICENSE_CASES)).orderBy("doc_id").collect()
    assert (
        dict(zip(LICENSE_CASES, (row.labels for row in rows), strict=True))
        == LICENSE_CASES
    )
    assert all(
        (0.5 <= row.score <= 1) if row.labels else row.score == 0 for row in rows
    )


def test_match_is_suppressed_only_by_enclosing_higher_priority_match(spark):
    rules = parse_signatures(
        1.0,
        """
        inner    two THREE
        outer    ONE two three four
        within   THREE four
        equal    one TWO three four
        astride  FOUR five
        """,
    )
    (row,) = scan_licenses(
        documents(spark, ["zero one two three four five"]), rules
    ).collect()
    assert [tuple(match)[:3] for match in row.matches] == [
        ("outer", 1, 4),
        ("inner", 2, 2),
        ("astride", 4, 2),
    ]


@settings(max_examples=600, deadline=None)
@given(st.sampled_from(SIGNATURES), st.data())
def test_keyword_prefilter_has_no_false_negatives(signature, data):
    match = data.draw(st.from_regex(re.compile(signature.regex), fullmatch=True))
    assert f" {signature.keyword}" in f" {match}"


def test_signatures_are_unique_and_exceed_minimum_count():
    assert len({signature.regex for signature in SIGNATURES}) == len(SIGNATURES) > 250


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    scanned = scan_licenses(odd)
    assert "Exchange" not in get_executed_plan(scanned).split("ArrowEvalPython")[0]
    assert sorted(row.n_words for row in scanned.collect()) == [
        0,
        0,
        0,
        4,
        60,
        60,
        70,
        80,
        400_000,
    ]
    assert listed(scan_licenses(nothing)) == []
    (long_doc,) = scan_licenses(
        documents(spark, [generate_text(400_000, 1) + " MIT License" * 2])
    ).collect()
    assert [match.first_word for match in long_doc.matches if match.is_pinned] == [
        400_000,
        400_002,
    ]
