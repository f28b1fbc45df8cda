"""Tests for license detection, using standard notice wording with fictional works and copyright holders."""

import re

import pytest

from revspan.llm.license_rules import (
    KEYWORD_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
)
from revspan.llm.licenses import scan_licenses
from revspan.llm.queries import license_findings
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice in the documentation.",
    "3. Neither name may be used to endorse or promote products derived from this software without permission.",
]
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify\n// it under the terms of the GNU {}General "
    "Public License as published by\n// the Free Software Foundation, either version 3 of the License{}."
)
CASES = {
    "Copyright Example Inc. All rights reserved.\n *\n * "
    + "\n * ".join(BSD_CLAUSES): ["BSD-3-Clause"],
    "\n".join(BSD_CLAUSES[:3]): ["BSD-2-Clause"],
    "\n".join([BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]]): [],
    f"{MIT_GRANT}\n#\n# {MIT_NOTICE}\n#\n# {WARRANTY_DISCLAIMER}": ["MIT"],
    f"{MIT_GRANT} {WARRANTY_DISCLAIMER}": ["MIT-0"],
    f"{MIT_GRANT} One. Two. {MIT_NOTICE}": ["MIT"],
    f"{MIT_GRANT} One. Two. Three. {MIT_NOTICE}": [],
    GNU_NOTICE_TEMPLATE.format("", ", or (at your option) any later version"): [
        "GPL-3.0-or-later"
    ],
    GNU_NOTICE_TEMPLATE.format("Lesser ", ""): ["LGPL-3.0"],
    GNU_NOTICE_TEMPLATE.format("Affero ", ""): ["AGPL-3.0"],
    "Released under the GPLv2": ["GPL-2.0"],
    "Distributed under the GNU GPL.": ["GPL"],
    "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. More.": [
        "MPL-2.0"
    ],
    "no full stop |\nLICENCED  UNDER CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Released under the MIT License. Licensed under CC BY-NC 4.0.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "All rights reserved.": [ALL_RIGHTS_RESERVED_RULE.license],
    "This is not licensed under the MIT License.": [],
    "A talk at MIT compared the Apache License 2.0 with the GPL.": [],
    f"{generate_text(1, 100_000)}\nReleased under the MIT License.": ["MIT"],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


@pytest.fixture(scope="module")
def scans(spark):
    return dict(
        zip(
            CASES,
            scan_licenses(documents(spark, enumerate(CASES))).collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_expected_licenses(scans, text):
    assert [finding.license for finding in scans[text].findings] == CASES[text]
    assert (scans[text].license is None) == (not CASES[text])


def test_reports_most_restrictive_license_and_sentence_offsets(scans):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    assert (scans[text].license, scans[text].category) == (
        "CC-BY-NC-4.0",
        "non_commercial",
    )
    assert (
        " ".join(text[finding.start : finding.stop] for finding in scans[text].findings)
        == text
    )


def test_reports_sentence_ids_when_no_rule_matches(scans):
    assert scans[f"{MIT_GRANT} One. Two. Three. {MIT_NOTICE}"].sentence_ids == [
        "free of charge",
        "include notice",
    ]


def test_rules_use_known_sentences_and_every_pattern_has_a_keyword():
    assert {
        name for rule in (*RULES, ALL_RIGHTS_RESERVED_RULE) for name in rule.sentences
    } == set(SENTENCE_PATTERNS)
    assert all(
        re.search(KEYWORD_PATTERN, pattern) for pattern in SENTENCE_PATTERNS.values()
    )


def test_handles_duplicates_null_ids_and_empty_input(spark):
    result = scan_licenses(
        documents(spark, [(None, "Released under the MIT License.")] * 2)
    ).collect()
    assert [(row.doc_id, row.license) for row in result] == [(None, "MIT")] * 2
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_licenses_in_sample_documents(spark, sample_dir, sample):
    expected_ids = {
        doc_id
        for doc_id, row in sample.items()
        if re.search("Licens|rights reserved", row["text"])
    }
    assert (
        {
            doc_id
            for doc_id, row in index_by_doc_id(
                license_findings(spark, sample_dir)
            ).items()
            if row.license
        }
        == expected_ids
        != set()
    )
