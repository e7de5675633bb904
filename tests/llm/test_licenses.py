"""Tests for license detection. Authors named in the notices are fictional."""

from tests.llm.support import create_documents_df, generate_prose, make_dirty_df
from tests.support import get_executed_plan, collect_sorted_rows
from tidemark.llm.license_rules import RULES, SENTENCE_PATTERNS
from tidemark.llm.licenses import scan_licenses

BSD_TEXT = """Copyright (c) 2020 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Ltd. nor the names of its contributors may
 *    be used to endorse or promote products derived from this software without permission."""
MIT_PERMISSION_CLAUSE = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies. "
GPL_TEXT = """# This program is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software Foundation,
# either version 2 of the License, or (at your option) any later version."""

CASES = [
    (None, []),
    ("", []),
    ("She lost her driving license, and MIT was the right place to be.", []),
    ("This is not licensed under the MIT License.", []),
    (
        f"{generate_prose(1, 3)}\nReleased under the MIT License.\n{generate_prose(2, 3)}",
        ["MIT"],
    ),
    ("RELEASED   UNDER\nTHE MIT LICENCE", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
    ),
    ("Distributed under the GNU Lesser General Public License v2.1.", ["LGPL-2.1"]),
    ("It is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Available under a Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
    ),
    ("Dual licensed under the MIT license or the GPLv2.", ["MIT", "GPL-2.0"]),
    ("All rights reserved. All rights reserved.", ["All-Rights-Reserved"]),
    ("The author has placed in the public domain whatever is here.", ["Public-Domain"]),
    (GPL_TEXT, ["GPL-2.0-or-later"]),
    (BSD_TEXT, ["All-Rights-Reserved", "BSD-2-Clause"]),
    (BSD_TEXT + BSD_ENDORSEMENT_CLAUSE, ["All-Rights-Reserved", "BSD-3-Clause"]),
    (MIT_PERMISSION_CLAUSE + MIT_NOTICE_CLAUSE, ["MIT"]),
    (f"{MIT_PERMISSION_CLAUSE}{generate_prose(3, 2)} {MIT_NOTICE_CLAUSE}", ["MIT"]),
    (f"{MIT_PERMISSION_CLAUSE}{generate_prose(3, 3)} {MIT_NOTICE_CLAUSE}", []),
    (MIT_NOTICE_CLAUSE + MIT_PERMISSION_CLAUSE, []),
    (
        f"{generate_prose(4, 20_000)} {'x' * 100_000}. Released under the ISC license.",
        ["ISC"],
    ),
]


def test_detects_licenses_from_ordered_sentence_matches(spark):
    docs = make_dirty_df(
        create_documents_df(spark, [text for text, _ in CASES]),
        "doc_id",
        "ids",
        "license",
    )
    scanned_df = scan_licenses(docs)
    assert "Python" not in get_executed_plan(scanned_df)
    actual = sorted(scanned_df.select("doc_id", "licenses").collect())
    assert actual == [(doc_id, licenses) for doc_id, (_, licenses) in enumerate(CASES)]


def test_selects_most_restrictive_grant_and_breaks_ties_by_first_occurrence(spark):
    texts = [
        "Released under the MIT License. Pictures are licensed under CC BY-NC 4.0.",
        "All rights reserved. Released under the ISC License. Released under the MIT License.",
        "All rights reserved.",
        None,
    ]
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, texts)), "doc_id", "license", "terms"
    ) == [
        (0, "CC-BY-NC-4.0", "non_commercial"),
        (1, "ISC", "permissive"),
        (2, "All-Rights-Reserved", "reserved"),
        (3, None, None),
    ]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        sentence for rule in RULES for sentence in rule.sentences
    } <= SENTENCE_PATTERNS.keys()


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
