import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubbyhouse.llm.definitions import LICENSE_PHRASES_SQL
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.licenses import LicenseRule, read_rules, scan_licenses
from cubbyhouse.llm.queries import license_mentions
from tests.llm.support import (
    assert_matches_sql,
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)

LICENSE_CASES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Photos: CC BY-NC-SA, text: CC BY.": ["cc-by", "cc-by-nc-sa"],
    "This is under the GNU General\nPublic License, version 3.": ["gpl-3.0"],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "It is not licensed under the GNU General Public License. All rights reserved.": [
        "all-rights-reserved"
    ],
    "GPLv2 with the Classpath exception": ["classpath-exception", "gpl-2.0"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Permit license plates; mit Erlaubnis; acc by nc": [],
}


def test_assigns_most_specific_license_label(spark):
    actual = (
        scan_licenses(make_documents_df(spark, assign_doc_ids(LICENSE_CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in actual] == list(LICENSE_CASES.values())
    assert all((0 < row.score <= 1) == bool(row.labels) for row in actual)


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    rule_specs = [
        ("inner", "b c", 1),
        ("outer", "a b c", 1),
        ("twin", "a b c", 1),
        ("beside", "c d", 1),
        ("low", "d e", 0),
    ]
    rules = [
        LicenseRule(label, pattern, pattern, "test", priority, 0.5)
        for label, pattern, priority in rule_specs
    ]
    (row,) = scan_licenses(
        make_documents_df(spark, [(1, "é A, b; c d e. b c")]), rules
    ).collect()
    unsuppressed = [
        (detection.start, detection.end, detection.label)
        for detection in row.detections
        if not detection.suppressed
    ]
    assert unsuppressed == [(1, 4, "outer"), (3, 5, "beside"), (6, 8, "inner")]


@pytest.mark.parametrize("tier", sorted({rule.tier for rule in read_rules()}))
def test_keyword_prefilter_has_no_false_negatives(tier):
    for rule in (rule for rule in read_rules() if rule.tier == tier):

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(
            st.just(rule.keyword),
            st.from_regex(re.compile(rule.pattern), fullmatch=True),
        )
        def assert_keyword_in_match(keyword, match):
            assert keyword in f" {match} "

        assert_keyword_in_match()


def test_license_mentions_match_sql_on_edge_cases(spark, make_corpus):
    texts = [
        *LICENSE_CASES,
        prose(1, 30_000) + " MIT_license",
        "cc by " * 3000,
        "cc by ſcc by mit license",
    ]
    docs = add_clashing_columns(
        make_documents_df(spark, add_edge_cases(assign_doc_ids(texts)))
    )
    actual = license_mentions(spark, make_corpus(documents=docs))
    assert_matches_sql(actual, docs, LICENSE_PHRASES_SQL)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual.collect()
    )


def test_license_mentions_match_sql_on_sample(spark, larger_source):
    assert_matches_sql(
        license_mentions(spark, larger_source),
        read_table(spark, larger_source),
        LICENSE_PHRASES_SQL,
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_detections_match_full_scan_without_keyword_prefilter(spark):
    texts = [*LICENSE_CASES, " ".join(LICENSE_CASES), prose(1)]
    rules = read_rules()
    for row in scan_licenses(make_documents_df(spark, assign_doc_ids(texts))).collect():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            texts[row.doc_id].encode().lower().decode(),
        )
        normalized_text = f" {' '.join(words)} "
        expected = [
            (
                *[normalized_text.count(" ", 0, offset) for offset in match.span()],
                rule.label,
                rule.tier,
            )
            for rule in rules
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
        ]
        assert sorted(detection[:4] for detection in row.detections) == sorted(expected)
