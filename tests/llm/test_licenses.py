"""Tests for license detection, using standard notice text with fictional copyright holders."""

import re

from lexitally.llm.license_rules import SENTENCE_PATTERNS
from lexitally.llm.licenses import keep_licensed, scan_licenses
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_plan

BSD_START = """/* Copyright (c) 2020 Some One. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_NAME = """ * 3. Neither the name of Some One nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_START = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all\n# copies."
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {}General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version. See the GNU General Public License for more details."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. Software distributed under the License is distributed on an "AS IS" BASIS."""

NOTICES = {
    BSD_START + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_START + BSD_SOURCE + BSD_BINARY + BSD_NAME: (["BSD-3-Clause"], "permissive"),
    BSD_START + BSD_BINARY + BSD_SOURCE: (["Unknown"], "unknown"),
    MIT_START + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_START: (["MIT-0"], "permissive"),
    GPL_HEADER.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GPL_HEADER.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    GPL_HEADER.format("Affero ", 3): (["AGPL-3.0-or-later"], "copyleft"),
    APACHE_HEADER: (["Apache-2.0"], "permissive"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "no full stop |\nRELEASED UNDER THE MIT LICENCE!!": (["MIT"], "permissive"),
    "Licensed under CC BY 4.0. Photos licensed under CC BY-NC-SA.": (
        ["CC-BY", "CC-BY-NC-SA"],
        "restricted",
    ),
    "Available under a Creative Commons Attribution-ShareAlike License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Released under the MIT License. " * 3
    + "All rights reserved.": (["MIT", "All-Rights-Reserved"], "proprietary"),
    "word " * 200_000
    + "This text is in the public domain.": (["Public-Domain"], "public_domain"),
    "Licensed under the Frobnicator Terms.": (["Unknown"], "unknown"),
    "The MIT License is popular. She lost her driving licence.": ([], "none"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "This program is released under the GNU GPL v3.": (["GPL-3.0-only"], "copyleft"),
    "Released under AGPLv3.": (["AGPL-3.0-only"], "copyleft"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under BSD 3-Clause.": (["BSD-3-Clause"], "permissive"),
    "Subject to MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "Released under GPLv2 or later.": (["GPL-2.0-or-later"], "copyleft"),
    "Released under GPLv2. You may also choose any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Released under GPLv2. It needs Python 3 or later.": (["GPL-2.0-only"], "copyleft"),
    "Apache runs on BSD. The GPL v3 is long.": ([], "none"),
}

# Minimal phrases covering every regex alternative of each sentence pattern.
LICENSE_PHRASES = {
    **{
        name: [pattern]
        for name, pattern in SENTENCE_PATTERNS.items()
        if re.fullmatch("[a-z ]+", pattern)
    },
    "ISC_PERMISSION": [
        f"permission to use copy modify {conjunction} distribute this software for any purpose with or"
        for conjunction in ("and", "and or")
    ],
    "BSD_SOURCE": [
        f"redistributions of source code must retain {a} copyright notice"
        for a in ("the", "the above")
    ],
    "BSD_BINARY": [
        f"redistributions in binary form must reproduce {a} copyright notice"
        for a in ("the", "the above")
    ],
    "UNENCUMBERED": [
        "free and unencumbered software released into the public domain",
        "under unlicense",
    ],
    "CC_ZERO": ["under cc0", "under cc 0", "under creative commons zero"],
    "PUBLIC_DOMAIN": [
        f"{verb} the public domain"
        for verb in ("is in", "are in", "placed in", "released into", "dedicated to")
    ],
    "MIT": [
        *(f"under {name} license" for name in ("mit", "mit style")),
        *(
            f"{grant} mit"
            for grant in ("license", "license identifier", "licensed under")
        ),
    ],
    "ISC": [
        f"{a} isc"
        for a in (
            "license",
            "under",
            "subject to",
            "governed by",
            "covered by",
            "license identifier",
        )
    ],
    "APACHE_2": [
        "under apache 2",
        "under apache v2",
        "under apache software license version 2",
    ],
    "BSD_3": ["under bsd 3 clause", "under 3 clause bsd", "under new bsd"],
    "BSD_2": ["under bsd 2 clause", "under 2 clause bsd", "under simplified bsd"],
    "MPL_2": ["under mpl 2", "under mpl v2", "under mozilla public license version 2"],
    "AGPL_3": [
        "under agpl 3",
        "under agplv3",
        "under affero general public license version 3",
    ],
    "LGPL_2_1": [
        "under lgpl 2 1",
        "under lgplv2 1",
        "under lesser general public license version 2 1",
    ],
    "LGPL_3": [
        "under lgpl 3",
        "under lgplv3",
        "under lesser general public license version 3",
    ],
    "GPL_2": ["under gpl 2", "under gplv2", "under general public license version 2"],
    "GPL_3": ["under gpl 3", "under gplv3", "under general public licence version 3"],
    "OR_LATER": ["any later version", "or later", "gpl 3 or later"],
    "CC_BY_NC_SA": [
        "under cc by nc sa",
        "under creative commons attribution noncommercial sharealike",
    ],
    "CC_BY_NC_ND": [
        "under cc by nc nd",
        "under creative commons attribution non commercial no derivatives",
    ],
    "CC_BY_NC": ["under cc by nc", "under creative commons attribution noncommercial"],
    "CC_BY_ND": ["under cc by nd", "under creative commons attribution noderivs"],
    "CC_BY_SA": ["under cc by sa", "under creative commons attribution share alike"],
    "CC_BY": ["under cc by", "under creative commons attribution"],
    "RIGHTS_RESERVED": ["all rights reserved"],
    "THE_LICENSE": [
        "under the license",
        "of this license",
        "with the license",
        "see the license",
    ],
}


def test_identifies_licenses_by_sentence_sequence(spark):
    rows_by_text = {
        row.text: row
        for row in scan_licenses(make_docs_df(spark, NOTICES).repartition(2)).collect()
    }
    for text, expected in NOTICES.items():
        assert (
            rows_by_text[text].licenses,
            rows_by_text[text].license_category,
        ) == expected, text[:300]
    assert rows_by_text[MIT_START + MIT_NOTICE].sentence_ids == [
        "MIT_PERMISSION",
        "MIT_KEEP_NOTICE",
    ]


def test_keyword_prefilter_has_no_false_negatives(spark, monkeypatch):
    assert LICENSE_PHRASES.keys() == SENTENCE_PATTERNS.keys()
    cases = [
        (name, separator + convert_case(phrase).replace(" ", separator) + separator)
        for name, phrases in LICENSE_PHRASES.items()
        for phrase in phrases
        for separator in (" ", "_", " - ", "\n * ", "\N{NO-BREAK SPACE}")
        for convert_case in (str.lower, str.upper)
    ]
    docs_df = make_docs_df(spark, [text for _, text in cases])
    with_prefilter = sorted(scan_licenses(docs_df).collect())
    assert [
        (name, text)
        for (name, text), row in zip(cases, with_prefilter)
        if name not in row.sentence_ids
    ] == []
    monkeypatch.setattr("lexitally.llm.licenses.CUES", "")
    assert with_prefilter == sorted(scan_licenses(docs_df).collect())


def test_filter_drops_abbreviated_copyleft_licenses(spark):
    texts = [
        "Released under AGPLv3.",
        "Subject to MPL 2.0.",
        "Distributed under Apache 2.0.",
    ]
    assert_rows_equal(keep_licensed(make_docs_df(spark, texts)), [(2, texts[2])])


def test_detects_no_licenses_in_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "licenses")
    )
    assert_rows_equal(
        scanned_df, [(*row, *CONFLICTING_COLUMN_NAMES, [], [], "none") for row in rows]
    )
    assert scan_licenses(make_docs_df(spark, [])).collect() == []


def test_filter_uses_no_python_udfs_or_shuffles(spark):
    filtered_df = keep_licensed(
        make_docs_df(spark, [MIT_START, "All rights reserved.", None]).coalesce(1)
    )
    assert_rows_equal(filtered_df, [(0, MIT_START), (2, None)])
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(filtered_df))
