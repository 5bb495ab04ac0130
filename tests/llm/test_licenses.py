"""Tests for license detection rules, the keyword prefilter and overlap resolution."""

from __future__ import annotations

import re

from newsvane.llm.licenses import Rule, default_rules, scan_licenses
from tests.llm import corpora
from tests.support import collect_tuples

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "CC BY-NC-SA 4.0. Photos: all rights reserved": [
        "all-rights-reserved",
        "cc-by-nc-sa-4.0",
    ],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Dual: GPLv3 or the 3-clause BSD licence": ["bsd-3-clause", "gpl-3.0"],
    "This is not licensed under the MIT license.": [],
    "Er kam mit einer Lizenz; they permit licenses and admit licensed cars.": [],
    "Tous droits réservés": ["all-rights-reserved"],
}


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(corpora.documents(spark, enumerate(NOTICES)))
    assert dict(collect_tuples(scanned_df.select("text", "licenses"))) == NOTICES
    assert all(
        bool(row.licenses) == (0 < row.score <= 1) for row in scanned_df.collect()
    )


def test_prefilter_has_no_false_negatives(spark):
    long_text = (
        "word " * 209_714 + "Apache\n\nLicense; MIT-license mit_LICENSE mit licenseé"
    )
    rows = [*enumerate([*NOTICES, long_text]), *corpora.EDGE_CASE_ROWS]
    result = scan_licenses(corpora.documents(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        words = corpora.tokenize(row.text)
        normalized_text = f" {' '.join(words)} "
        expected = [
            (normalized_text.count(" ", 0, match.start()), str(rule.label))
            for rule in default_rules()
            for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text)
        ]
        assert row.n_words == len(words)
        assert sorted((hit.start, str(hit.label)) for hit in row.detections) == sorted(
            expected
        )


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        Rule("inner", ("b",), "b", 99),
        Rule("left", ("b",), "a b c", 10),
        Rule("right", ("d",), "c d", 20),
        Rule("twin", ("d",), "c d", 20),
        Rule("gated", ("absent",), "e", 50),
    ]
    scanned_df = scan_licenses(
        corpora.documents(spark, [(1, "a b c"), (2, "a b c d e")]), rules
    )
    result_df = scanned_df.select("doc_id", "licenses", "score")
    corpora.assert_rows_equal_unordered(
        result_df, [(1, ["left"], 0.1), (2, ["right"], 0.2)]
    )


def test_empty_input(spark):
    assert collect_tuples(scan_licenses(corpora.documents(spark, []))) == []
