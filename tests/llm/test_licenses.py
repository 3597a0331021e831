import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkcast.llm import queries
from forkcast.llm.license_rules import RULES, LicenseRule
from forkcast.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

# Synthetic license notices in common phrasings, mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "Licensed under the Apache\n * License, Version 2.0 (the License)": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
    "the License, or (at your option) any later version.": ["lgpl-2.1-or-later"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "CC BY-NC-ND, see https://creativecommons.org/licenses/by-nc-nd/4.0/": [
        "cc-by-nc",
        "cc-by-nc-nd",
    ],
    "GPLv3, or else the BSD 3-Clause. Tous droits réservés.": [
        "all-rights-reserved",
        "bsd-3-clause",
        "gpl-3",
    ],
    "Wir fahren mit dem Bus. An Apache helicopter; a driving license; thunder the mit licenses": [],
    "under the MİT license, écc by nc, cc by nc": [],
}


def tokenize(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_detections(text):
    """Run every rule on the full text without keyword prefiltering, then resolve overlapping matches pairwise."""
    normalised = " ".join(tokenize(text))
    matches = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()) + 1,
            (rule.confidence, -rule_index),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalised)
    ]
    outermost = [
        a
        for a in matches
        if not any(
            b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b > a) for b in matches
        )
    ]
    best = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2][0] > a[2][0] for b in outermost)
    ]
    return sorted(
        (*a[:2], -a[2][1]) for a in matches if a in best or RULES[-a[2][1]].pinned
    )


def spans(row):
    return sorted(
        (detection.start, detection.end, detection.rule) for detection in row.detections
    )


def test_common_notices_get_most_specific_label(spark):
    actual = (
        scan_licenses(documents(spark, enumerate(NOTICES))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in actual] == list(NOTICES.values())
    assert [actual[n].score for n in (0, 1, -1)] == [0.9, 1.0, 0.0]


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark):
    matching_texts = []
    for rule in RULES:

        @given(st.from_regex(rule.pattern.replace("?+", "?"), fullmatch=True))
        @settings(max_examples=4, derandomize=True, database=None, deadline=None)
        def collect_examples(text):
            matching_texts.append(text)

        collect_examples()
    texts = (
        matching_texts
        + [" ".join(matching_texts[start::40]) for start in range(40)]
        + [" ".join(NOTICES)]
    )
    actual = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert len(RULES) > 200 and [*map(spans, actual)] == [*map(plain_detections, texts)]


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(spark):
    rules = [
        LicenseRule("first", "a", "a b", 0.5),
        LicenseRule("twin", "b", "a b", 0.5),
        LicenseRule("strong", "c", "b c", 0.9),
    ]
    rules += [
        LicenseRule("after", "d", "c d", 0.5),
        LicenseRule("wide", "x", "x b c", 0.1),
        LicenseRule("peer", "e", "b e", 0.5),
    ]
    expected = {
        "a b": ["first"],
        "a b c d": ["strong"],
        "x b c": ["wide"],
        "a b e": ["first", "peer"],
    }
    expected["a b b c c d"] = ["after", "first", "strong"]
    actual = (
        scan_licenses(documents(spark, enumerate(expected)), rules)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(expected.values())


@pytest.mark.parametrize("n_rows", [0, 7])
def test_handles_edge_case_documents(spark, tmp_path, n_rows):
    long_text = (
        f"{generate_text(0, 200_000)} {'CC-BY-NC ' * 5000} under the MIT license"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " -- "),
        (4, long_text),
        (5, "cc_by_nc"),
        (5, "cc_by_nc"),
        (None, "é cc by nc"),
    ][:n_rows]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    no_match = (0, 0, None, None, "", "", 0.0)
    single_match = ("cc-by-nc", "cc-by-nc", 0.6)
    expected = [
        (None, 4, 1, 1, 1, *single_match),
        (1, *no_match),
        (2, *no_match),
        (3, *no_match),
    ]
    expected += [
        (4, 215_004, 5001, 200_000, 215_000, "cc-by-nc,mit", "cc-by-nc,mit", 0.6),
        (5, 3, 1, 0, 0, *single_match),
    ]
    assert (
        queries.license_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
        == expected[:n_rows]
    )
    assert len(scan_licenses(docs).collect()) == len(expected[:n_rows])
