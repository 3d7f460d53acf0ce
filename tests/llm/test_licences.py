"""Tests for licence detection. The copyright holders in the notices are fictional."""

from patronage.llm import queries
from patronage.llm.licence_rules import RULES, SENTENCE_PATTERNS
from patronage.llm.licences import scan_licences
from tests.helpers import collect_by_key, physical_plan
from tests.llm.corpus import (
    make_documents,
    generate_text,
    load_sample_texts,
    with_clashing_columns,
)

BSD_GRANT = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
"""
BSD_SOURCE_CLAUSE = "# 1. Redistributions of source code must retain the above\n#    copyright notice.\n"
BSD_BINARY_CLAUSE = (
    "# 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ADVERTISING_CLAUSE = "All advertising materials mentioning features or use of this software must say so. "
BSD_ENDORSEMENT_CLAUSE = """Neither the name of Example Ltd nor those of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software, to deal in it. The above copyright notice and this permission notice shall be included in
all copies. """
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose is given. "
GNU = """You can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or (at
your option) any later version."""

NOTICES = [
    (
        f"(c) Example Ltd. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{WARRANTY_DISCLAIMER}",
        "BSD-2-Clause",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        "BSD-3-Clause",
    ),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        "BSD-4-Clause",
    ),
    (MIT + WARRANTY_DISCLAIMER, "MIT"),
    (ISC + WARRANTY_DISCLAIMER, "ISC"),
    (GNU, "LGPL-2.1-or-later"),
    ("Licenced under GPLv2+", "GPL-2.0-or-later"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0-only",
    ),
    ("Released under the GNU AGPL.", "AGPL"),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0 MIT"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. If not",
        "MPL-2.0",
    ),
    ("no full stop before\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Available under a Creative Commons Attribution-ShareAlike licence.", "CC-BY-SA"),
    (
        "This is free and unencumbered software released into the public domain.",
        "Unlicense",
    ),
    ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
    (f"{generate_text(1, 200_000)} Released under the MIT License.", "MIT"),
    ("This is not licensed under the MIT License. She studied the GPL at MIT.", ""),
]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} == dict(
        SENTENCE_PATTERNS
    ).keys()


def test_detects_licences_in_notices(spark):
    result = collect_by_key(
        scan_licences(make_documents(spark, [text for text, _ in NOTICES])), "doc_id"
    )
    assert [" ".join(result[i].licences) for i in sorted(result)] == [
        name for _, name in NOTICES
    ]


def test_keyword_prefilter_does_not_drop_known_sentences(spark, monkeypatch):
    short_notices = [
        "This file is subject to the terms of the MPL 2.0.",
        "Governed by BSD-3-Clause.",
        f"{ISC}The software is provided as is.",
        "Do not endorse or promote products derived from this software without asking.",
        "Released under\tMIT.",
        "Released under: ISC.",
        "CC\nBY 4.0",
    ]
    docs = make_documents(
        spark, short_notices + [text for text, _ in NOTICES if len(text) < 2000]
    )
    result = collect_by_key(scan_licences(docs), "doc_id")
    monkeypatch.setattr("patronage.llm.licences.CUES", ("",))
    assert result == collect_by_key(scan_licences(docs), "doc_id")
    assert [result[i].licences for i in range(3)] == [
        ["MPL-2.0"],
        ["BSD-3-Clause"],
        ["ISC"],
    ]
    assert all(result[i].sentence_ids for i in range(len(short_notices)))


def test_clause_order_usage_classification_and_edge_cases(spark):
    multi_licence = "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT."
    rows = [
        (1, BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER),
        (2, multi_licence),
        (2, multi_licence),
        (None, ""),
        (3, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = (
        scan_licences(docs)
        .select("doc_id", "licences", "usage", "unmatched_ids")
        .collect()
    )
    assert actual == [
        (1, [], "unknown", ["bsd-grant", "bsd-binary", "bsd-source", "as-is"]),
        *[(2, ["CC-BY-NC-4.0", "MIT"], "restricted", [])] * 2,
        (None, [], "none", []),
        (3, [], "none", []),
    ]
    assert scan_licences(docs.limit(0)).collect() == []


def test_document_licences_query_detects_licences_without_udfs_or_shuffles(
    spark, data_dir
):
    licence_phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    result = queries.document_licences(spark, data_dir)
    assert not any(
        node in physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )
    assert dict(result.select("doc_id", "licences").collect()) == {
        doc_id: [name for name, phrase in licence_phrases.items() if phrase in text]
        for doc_id, text in load_sample_texts(data_dir).items()
    }
