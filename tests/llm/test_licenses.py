import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tankbook.llm import licenses, queries
from tankbook.llm.license_rules import RULES, Rule
from tankbook.llm.licenses import Match, LicenseScanner, resolve_overlapping_matches
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    doc,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BSD_PREAMBLE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the conditions are met in the materials provided with the distribution."""
BSD_ENDORSEMENT_CLAUSE = (
    "No name may be used to endorse or promote products derived from this software."
)
BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must say so."
)

# Synthetic notices based on each license's standard wording, mapped to their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "# SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    " * under the terms of the GNU Lesser General Public\n * License as published by the Free"
    " Software Foundation; either\n * version 2.1 of the License, or (at your option) any later"
    " version.": "lgpl-2.1-or-later",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Affero General Public License v3.0": "agpl-3.0",
    "Dual licensed: GPLv2 or the Mozilla Public License 2.0": "gpl-2.0,mpl-2.0",
    "Released under the GPL v3 or later": "gpl-3.0-or-later",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "See http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "Photo: CC BY. Text: CC-BY-NC-ND": "cc-by,cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa-4.0",
    "https://creativecommons.org/licenses/by-sa/2.5/": "cc-by-sa",
    "Licencia Creative Commons Atribución-NoComercial": "cc-by-nc",
    "Creative Commons Namensnennung - Weitergabe unter gleichen Bedingungen": "cc-by-sa",
    f"{BSD_PREAMBLE} THIS SOFTWARE IS PROVIDED as it is.": "bsd-2-clause",
    f"{BSD_PREAMBLE} {BSD_ENDORSEMENT_CLAUSE}": "bsd-3-clause",
    f"{BSD_PREAMBLE} {BSD_ADVERTISING_CLAUSE} {BSD_ENDORSEMENT_CLAUSE}": "bsd-4-clause",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "© 2024. Tous droits réservés.": "all-rights-reserved",
    "All rights reserved, including those for text and data mining.": (
        "all-rights-reserved,no-ai-training"
    ),
    "This file is not licensed under the MIT License.": "",
    "It is no longer available under the Apache License 2.0, but the ISC license.": "isc",
    "Wir fahren mit Lizenz. Submit license plates. We run Apache 2.4. Artistic license!": "",
}
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.mark.parametrize("text", NOTICES, ids=range(len(NOTICES)))
def test_scanner_returns_most_specific_labels(text):
    findings = LicenseScanner().findings(
        f"{generate_text(1, 20)}\n{text}\n{generate_text(2, 20)}".encode()
    )
    assert ",".join(findings["labels"]) == NOTICES[text]
    assert 0.5 < findings["score"] <= 1 if NOTICES[text] else findings["score"] == 0


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 20))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 20]:
        pattern = re.sub(r"\\S\+ \)\{.*?\}", "any )", rule.pattern).replace(
            r"\S+", "any"
        )
        example = data.draw(st.from_regex(pattern, fullmatch=True))
        assert set(rule.keywords) & set(example.split(" ")), rule
        assert example == " ".join(re.findall(WORD_PATTERN, example)), rule


@given(st.sets(st.tuples(st.integers(0, 4), st.integers(0, 12), st.integers(1, 5))))
def test_overlap_resolution_matches_brute_force(raw_matches):
    matches = [
        Match(rule, start, start + length) for rule, start, length in raw_matches
    ]

    def contains(outer, inner):
        same_span = outer[1:] == inner[1:]
        covers = outer.start <= inner.start and inner.end <= outer.end
        return outer.rule < inner.rule if same_span else covers

    expected = set()
    for match in sorted(matches):
        overlaps = any(
            match.start < accepted.end and accepted.start < match.end
            for accepted in expected
        )
        if not overlaps and not any(contains(other, match) for other in matches):
            expected.add(match)
    assert resolve_overlapping_matches(matches) == expected


def test_detections_include_word_spans_and_respect_custom_rule_priority(spark):
    rules = [Rule("house", ("plus",), "license plus", "name", 0.5), *RULES]
    (result,) = collect_rows(
        licenses.scan_licenses(create_df(spark, [doc(1, "Ü MIT-license plus")]), rules)
    )
    spans = [
        (d["label"], d["start"], d["end"], d["suppressed"])
        for d in result["detections"]
    ]
    assert spans == [("mit", 1, 3, True), ("house", 2, 4, False)]
    assert (result["labels"], result["score"]) == (["house"], 0.5)


def test_drops_only_rows_with_excluded_licenses(spark):
    allowed_rows = [doc(1, "CC BY 4.0"), *edge_case_rows()]
    docs = create_df(spark, [doc(1, "CC BY-NC 4.0"), doc(None, "GPLv3"), *allowed_rows])
    assert_same_rows(
        licenses.drop_licensed(docs, "-nc|gpl"), with_conflicting_columns(allowed_rows)
    )
    assert licenses.scan_licenses(create_df(spark, [])).count() == 0


def test_license_report_counts_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [
        *NOTICES,
        "cc by cc by_CC\tBY",
        "mit licenses, émit license, mit\u00a0license",
    ]
    texts.append(f"{generate_text(3, 30_000)} {'MIT License ' * 3000}")
    rows = [doc(-n, text) for n, text in enumerate(texts, 1)] + edge_case_rows()
    rows += pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    pq.write_table(
        pa.Table.from_pylist(rows, DOC_SCHEMA), tmp_path / "documents.parquet"
    )

    def build_expected_row(row):
        text = (row["text"] or "").encode().lower().decode()
        words = re.findall(WORD_PATTERN, text)
        labels_by_position = {
            i: label
            for phrase, label in PHRASES.items()
            for phrase_words in [phrase.split()]
            for i in range(len(words))
            if words[i : i + len(phrase_words)] == phrase_words
        }
        return row | {
            "n_words": len(words),
            "n_base": len(labels_by_position),
            "first_word": min(labels_by_position, default=None),
            "last_word": max(labels_by_position, default=None),
            "base_labels": ",".join(sorted(set(labels_by_position.values()))),
        }

    report = queries.license_report(spark, str(tmp_path))
    assert_same_rows(report.drop("labels", "score"), map(build_expected_row, rows))
    labels = {row["doc_id"]: row["labels"] for row in collect_rows(report)}
    assert (
        labels[-1 - texts.index("Licensed under CC BY-NC 4.0.")] == "cc-by,cc-by-nc-4.0"
    )
