"""Test license pattern matching, keyword prefiltering and overlap resolution."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.licenses import LicenseRule, scan_licenses, load_standard_rules
from tests.llm.corpus import make_documents_df, make_corpus_df, generate_sentences
from tests.support import collect_rows

# Synthetic notices in common wordings, mapped to their expected labels.
LICENSE_NOTICES = {
    "Released under the MIT\n * License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache", "apache-2.0"],
    "under the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "// SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-only": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "© Exemple. Tous droits réservés.": ["all-rights-reserved"],
    "Submit license plates to the general public; the apache flew over a curl of smoke.": [],
    generate_sentences(0, 500): [],
}


def collect_detections(scanned_df):
    rows = scanned_df.orderBy("doc_id").collect()
    return [
        [
            (detection.first_word, detection.end_word, detection.rule)
            for detection in row.detections
        ]
        for row in rows
    ]


def resolve_overlaps_brute_force(line, rules):
    spans = [
        (
            line.count(" ", 0, match.start()),
            line.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", line)
    ]
    maximal_spans = [
        span
        for span in spans
        if not any(
            other[0] <= span[0] and other[1] >= span[1] and other[:2] != span[:2]
            for other in spans
        )
    ]
    return sorted(
        span
        for span in maximal_spans
        if not any(
            other[0] < span[1] and span[0] < other[1] and other[2] < span[2]
            for other in maximal_spans
        )
    )


def test_common_notices_get_most_specific_and_base_labels(spark):
    rows = collect_rows(
        scan_licenses(make_documents_df(spark, LICENSE_NOTICES)),
        "doc_id",
        "labels",
        "score",
    )
    assert [labels for _, labels, _ in rows] == list(LICENSE_NOTICES.values())
    assert all(0.5 < score <= 1 if labels else score == 0 for _, labels, score in rows)


def test_overlaps_resolve_by_containment_then_priority(spark):
    patterns = ["b", "c d", "a b c", "c d"]
    rules = [
        LicenseRule(f"rule{n}", pattern[0], 1.0, pattern)
        for n, pattern in enumerate(patterns)
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, ["a b c", "a b c d", "c d b"]), rules
    )
    assert collect_detections(scanned_df) == [
        [(0, 3, 2)],
        [(2, 4, 1)],
        [(0, 2, 1), (2, 3, 0)],
    ]


def test_keyword_prefilter_matches_brute_force_scan(spark):
    rules, phrases = load_standard_rules(), []
    assert len(rules) > 200
    for rule in rules:

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True))
        def check_and_collect_phrase(phrase):
            assert rule.keyword in phrase.split(" "), rule
            phrases.append(phrase)

        check_and_collect_phrase()

    rng = random.Random(0)
    lines = [*phrases, *(" ".join(rng.choices(phrases, k=6)) for _ in range(200))]
    expected = [resolve_overlaps_brute_force(line, rules) for line in lines]
    assert (
        collect_detections(scan_licenses(make_documents_df(spark, lines))) == expected
    )


def test_long_text_with_many_licenses_is_scanned_in_full(spark):
    scanned_df = scan_licenses(
        make_documents_df(spark, ["under the GPL, MIT License. " * 20_000])
    )
    counts_df = scanned_df.selectExpr(
        "n_words", "size(detections)", "size(base_mentions)"
    )
    assert collect_rows(counts_df) == [(100_000, 40_000, 20_000)]


def test_duplicate_and_null_id_rows_are_scanned_independently(spark):
    documents_df = make_corpus_df(
        spark, "documents", [(1, "MIT license"), (1, "MIT license"), (None, None)]
    )
    assert collect_rows(scan_licenses(documents_df), "doc_id", "n_words", "labels") == [
        (None, 0, []),
        *[(1, 2, ["mit"])] * 2,
    ]
