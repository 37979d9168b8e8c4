"""Tests for license detection. Notices use standard wording with fictional copyright holders."""

from collections import Counter

from caselake.llm.license_rules import RULES, SENTENCE_PATTERNS
from caselake.llm.license_scan import scan_licenses
from caselake.llm.queries import license_report
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_documents_df,
    edge_case_rows,
    random_text,
    records,
    add_colliding_columns,
)
from tests.support import read_table

BSD_HEADER = """/* Copyright (c) 2020 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary
 *    form must reproduce the above copyright notice.
"""
BSD_THIRD_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote
 *    products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = """# Permission is hereby granted, free of charge, to any
# person obtaining a copy of this software.
"""
MIT_NOTICE = (
    "# The above copyright notice and this permission notice shall be included.\n"
)
GPL = "You can redistribute it under the terms of the GNU General\nPublic License as published by "

CASES = {
    BSD_HEADER + BSD_THIRD_CLAUSE + BSD_DISCLAIMER: ["BSD-3-Clause"],
    BSD_HEADER + BSD_DISCLAIMER: ["BSD-2-Clause"],
    BSD_HEADER
    + " * 3. A licence fee is due.\n"
    + BSD_DISCLAIMER: ["All-Rights-Reserved"],
    "MIT License\n\nCopyright 2021 Ann Lee\n\n" + MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_NOTICE + MIT_GRANT: [],
    GPL
    + "the Free Software Foundation; either version 2 of the License, or (at your option) any "
    "later version.": ["GPL-2.0-or-later"],
    "Under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1-only"],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "Subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
    "A Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence": [
        "CC-BY-NC-SA-4.0"
    ],
    "junk###\nReleased under the MIT Licence\nPhotos: CC BY-SA\nMIT license.": [
        "MIT",
        "CC-BY-SA",
    ],
    "This file is not licensed under the MIT License.": [],
    "She studied at MIT. Her driving licence is from Apache County.": [],
    f"{random_text(1, 50_000)}. All rights\nreserved.": ["All-Rights-Reserved"],
}
# License notices that appear in the sample documents.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_detects_licenses_by_sentence_sequence(spark):
    rows_by_text = {
        row["text"]: row
        for row in records(scan_licenses(make_documents_df(spark, enumerate(CASES))))
    }
    assert {text: row["licenses"] for text, row in rows_by_text.items()} == CASES
    expected_sentence_ids = (
        "copyright rights_reserved bsd_grant bsd_source bsd_binary as_is".split()
    )
    assert (
        rows_by_text[BSD_HEADER + BSD_DISCLAIMER]["license_sentences"]
        == expected_sentence_ids
    )


def test_edge_case_rows_and_empty_input(spark):
    docs_df = add_colliding_columns(
        make_documents_df(spark, edge_case_rows()), "licenses", "license_sentences"
    )
    actual = records(scan_licenses(docs_df))
    assert_extra_columns_unchanged(actual)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        edge_case_rows()
    )
    assert all(row["licenses"] == row["license_sentences"] == [] for row in actual)
    assert records(scan_licenses(make_documents_df(spark, []))) == []


def test_report_matches_notices_in_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table(data_dir / "sf0.01", "documents")
    }
    report = records(license_report(spark, data_dir / "sf0.01"))
    assert len(report) == len(texts) and any(row["n_licenses"] for row in report)
    for row in report:
        expected = {
            name for notice, name in NOTICES.items() if notice in texts[row["doc_id"]]
        }
        assert set(filter(None, row["licenses"].split(","))) == expected
