from __future__ import annotations

import random
from pathlib import Path

import pytest
import regex

from gaugespark.llm import licenses, queries
from gaugespark.llm.corpus import read_corpus_table
from gaugespark.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_prose,
)

# License notices with a fictitious copyright holder.
BSD = """Copyright (c) 2020 Nobody. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice in the documentation.
"""
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Nobody nor any other may be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License, or (at your option)
# any later version."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

# Excerpts of full license texts: the header, plus later sentences that mention a license.
APACHE_TEXT = """Apache License\nVersion 2.0, January 2004

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

END OF TERMS AND CONDITIONS\n\nLicensed under the Apache License, Version 2.0 (the "License"). Unless required by law,
software distributed under the License is distributed on an "AS IS" BASIS."""
GNU_HEADER_TEMPLATE = """GNU {}GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Nobody, Inc. Everyone is
permitted to copy and distribute verbatim copies of this license document. """
GPL_BODY = "You may link a work licensed under the GNU Affero General Public License. END OF TERMS AND CONDITIONS\n\n"

MISLEADING_TEXTS = {
    "The survey is subject to approval by MIT.": [],
    "The tribe was governed by Apache elders.": [],
    "Funds were released under MIT supervision in 2 lots.": [],
    "This code was never licensed under the MIT License.": [],
    "It isn't currently released or distributed under the ISC licence.": [],
    "No part of this work is available under CC0.": [],
    "Released under the GPL, not the MIT License.": ["GPL"],
    "All rights reserved. This text may not be copied without written permission. It uses a font released under the "
    "MIT License.": ["All-Rights-Reserved", "MIT"],
    "Licensed under MIT.": ["MIT"],
    "Distributed under the MIT or Apache licenses.": ["MIT", "Apache"],
    "Use of this code is governed by a BSD-style license.": ["BSD"],
    "SPDX-License-Identifier: GPL-2.0+\nCopyright 2020 MIT": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    APACHE_TEXT: ["Apache-2.0"],
    GNU_HEADER_TEMPLATE.format("") + GPL_BODY + GPL.format("", "3"): ["GPL-3.0"],
    GNU_HEADER_TEMPLATE.format("LESSER ")
    + GNU_HEADER_TEMPLATE.format("")
    + GPL_BODY: ["LGPL-3.0", "GPL-3.0"],
}

# Full license texts shipped with many Linux distributions.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LICENSES = {
    **{
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    },
    **{name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")},
    "BSD": "BSD-3-Clause",
}


def sentence_by_sentence(text: str) -> list[str]:
    """Detect licenses in pure Python by applying the scanner's patterns and rules to every sentence."""
    sentence_ids = []
    for sentence in regex.split(licenses.SENTENCE_END_PATTERN, text.lower()):
        for pattern, replacement in licenses.NORMALISATION_RULES:
            sentence = regex.sub(pattern, replacement, sentence)
        matches = []
        for name, pattern in licenses.SENTENCE_PATTERNS.items():
            if match := regex.search(rf"\b(?:{pattern})\b()", sentence.strip()):
                suffix = (match[1] or "").replace(" ", "-").upper()
                matches.append(
                    (
                        match.end(),
                        name + suffix + ".0" * (name != "bsd" and suffix[-2:-1] == "-"),
                    )
                )
        is_grant = (
            regex.search(licenses.ANY_GRANT_PATTERN, sentence.strip()) is not None
        )
        sentence_ids += [name for _, name in sorted(matches)] or [
            licenses.OTHER_GRANT
        ] * is_grant
    sequence = " ".join(sentence_ids)
    for pattern, name in licenses.RULES:
        sequence = regex.sub(
            rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>".replace("$1", r"\1"), sequence
        )
    return list(dict.fromkeys(regex.findall("<(.+?)>", sequence))) or [
        licenses.ALL_RIGHTS_RESERVED
    ] * ("reserved" in sentence_ids)


def test_ignores_bare_names_negations_and_mentions_inside_license_texts(spark):
    assert collect_by_doc_id(
        scan_licenses(documents(spark, MISLEADING_TEXTS)), "licenses"
    ) == list(MISLEADING_TEXTS.values())


@pytest.mark.skipif(
    not all((SYSTEM_LICENSE_DIR / name).exists() for name in FULL_TEXT_LICENSES),
    reason="no licence texts here",
)
def test_full_license_text_matches_only_its_own_license(spark):
    texts = [(SYSTEM_LICENSE_DIR / name).read_text() for name in FULL_TEXT_LICENSES]
    assert collect_by_doc_id(scan_licenses(documents(spark, texts)), "licenses") == [
        [name] for name in FULL_TEXT_LICENSES.values()
    ]


def test_mixed_notices_match_reference_implementation(spark):
    rng = random.Random(7)
    source_texts = [
        *MISLEADING_TEXTS,
        BSD,
        ENDORSEMENT_CLAUSE,
        MIT_GRANT,
        MIT_NOTICE,
        WARRANTY_DISCLAIMER,
        generate_prose(9, 1),
    ]
    fragments = [
        *source_texts,
        *(
            sentence
            for text in source_texts
            for sentence in regex.split(r"\. |\n\n", text)
        ),
    ]
    texts = [
        rng.choice([" ", ". ", "\n\n"]).join(
            rng.choices(fragments, k=rng.randint(1, 5))
        )
        for _ in range(400)
    ]
    assert collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "licenses"
    ) == list(map(sentence_by_sentence, texts))


def test_identifies_license_from_sentence_sequence(spark):
    cases = {
        BSD: ["BSD-2-Clause"],
        BSD + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
        ENDORSEMENT_CLAUSE + " " + BSD: ["BSD-2-Clause"],
        GPL.format("", "2"): ["GPL-2.0-or-later"],
        GPL.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
        MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
        MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
        "This form is subject to the terms of the Mozilla Public License, v. 2.0. If not": [
            "MPL-2.0"
        ],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "Licenced under GPLv3.": ["GPL-3.0"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
            "CC-BY-SA-4.0"
        ],
        "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": ["MIT"],
        "Licensed under the Frobnication Licence.": ["Unknown"],
        "© 2021 Nobody. All rights reserved.": ["All-Rights-Reserved"],
        "This is not licensed under the MIT License.": [],
        "They studied at MIT and have a driving licence. The Apache helicopter is on the right.": [],
        f"{generate_prose(50_000, 1)}\nReleased under the MIT License.": ["MIT"],
        **{text: [] for text in EDGE_CASE_TEXTS},
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses"
    ) == list(cases.values())


def test_most_restrictive_license_takes_precedence(spark):
    texts = [
        "Released under the MIT License. The pictures are licensed under CC BY-NC 4.0.",
        None,
    ]
    result_df = (
        scan_licenses(documents(spark, texts))
        .orderBy("doc_id")
        .select("sentence_ids", "license", "category")
    )
    expected = [
        (["mit", "cc-BY-NC-4.0"], "CC-BY-NC-4.0", "non_commercial"),
        ([], None, "none"),
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_query_detects_standard_notices_without_false_positives(spark, medium_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    texts = collect_by_doc_id(read_corpus_table(spark, medium_dir), "text")
    for text, detected_license in zip(
        texts,
        collect_by_doc_id(queries.licenses(spark, medium_dir), "license"),
        strict=True,
    ):
        if expected_licenses := [
            name for notice, name in notices.items() if notice in text
        ]:
            assert detected_license in expected_licenses
        elif "licens" not in text.lower() and "rights" not in text.lower():
            assert detected_license is None
