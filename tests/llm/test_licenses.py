import re
from itertools import pairwise
from random import Random

import pytest

from classmill.llm import licenses
from classmill.llm.license_templates import LICENSES, License
from tests.llm.corpus import documents, prose, add_conflicting_columns
from tests.support import collect_rows

MIT_GRANT = LICENSES[0].wordings[-1]


def split_words(text):
    return re.findall(r"[^\W_]+(?:\.\d+)?", text.lower())


def shingles(text):
    return set(pairwise(split_words(text)))


@pytest.fixture(scope="module")
def cases(odd_rows):
    """Return (doc_id, text, expected licenses) rows for every template at every window offset, plus edge cases."""
    template_cases = [
        (
            f"{prose(offset, offset)} {template} {prose(offset, offset % 3 * 20)}",
            [license_def.name],
        )
        for license_def in LICENSES
        for template in license_def.wordings
        for offset in range(licenses.WINDOW + 1)
    ]
    edge_cases = [
        (MIT_GRANT.replace("merge", "blend").replace("any person", "anybody"), ["MIT"]),
        (MIT_GRANT.upper().replace(" ", "\n * "), ["MIT"]),
        (MIT_GRANT[: len(MIT_GRANT) // 2], []),
        (f"All rights {prose(1, 200)} rights reserved, under the MIT campus", []),
        (
            f"Released under the MIT License. {prose(2, 40_000)} All rights reserved",
            ["All-Rights-Reserved", "MIT"],
        ),
    ]
    rows = [
        (doc_id, *case)
        for doc_id, case in enumerate(edge_cases + template_cases, start=1000)
    ]
    return [*rows, rows[1], *((doc_id, text, []) for doc_id, text in odd_rows)]


@pytest.fixture(scope="module")
def scanned(scattered, cases):
    docs = add_conflicting_columns(
        documents(scattered, [row[:2] for row in cases]),
        "words",
        "band",
        "licenses",
        "terms",
    )
    return collect_rows(licenses.scan_licenses(docs))


def test_scan_detects_exactly_the_expected_licenses(cases, scanned):
    assert len(scanned) == len(cases)
    assert {row["doc_id"]: row["licenses"] for row in scanned} == {
        doc_id: expected for doc_id, _, expected in cases
    }


def test_scan_reports_exact_containment_and_strictest_terms(cases, scanned):
    by_id = {row["doc_id"]: (row["terms"], row["containment"]) for row in scanned}
    assert by_id[1000] == (
        "permissive",
        len(shingles(MIT_GRANT) & shingles(cases[0][1])) / len(shingles(MIT_GRANT)),
    )
    assert by_id[1004] == ("reserved", 1.0) and by_id[None] == ("none", None)


def test_titles_excerpts_and_common_notices_match_only_expected_licenses(spark):
    expected = {
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["GPL-3.0"],
        "Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/": [
            "Apache-2.0"
        ],
        '1. Definitions.\n"License" shall mean the terms and conditions for use, reproduction,\nand distribution as '
        "defined by Sections 1 through 9 of this document.": ["Apache-2.0"],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": [
            "CC-BY-SA-4.0"
        ],
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["CC-BY-NC-SA-4.0"],
        "Photo: CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["CC-BY-NC-SA-3.0"],
        "under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License": [
            "CC-BY-NC-SA-3.0"
        ],
        "https://creativecommons.org/licenses/by-nc-sa/2.5/": [],
        "under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5 License": [],
        "SPDX-License-Identifier: CC-BY-3.0": ["CC-BY-3.0"],
        "SPDX-License-Identifier: CC-BY-NC-2.5": [],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR (ISC AND MIT)": [
            "GPL-2.0",
            "ISC",
            "MIT",
        ],
        'license = "MIT OR Apache-2.0"': ["Apache-2.0", "MIT"],
        "License: MIT": ["MIT"],
        "Driving license: none, and MIT or ISC is far away": [],
        "Licensed under the Apache 2.0 license": ["Apache-2.0"],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 1, or (at your option) any later "
        "version.": ["GPL-1.0"],
    }
    actual = collect_rows(licenses.scan_licenses(documents(spark, enumerate(expected))))
    assert {
        list(expected)[row["doc_id"]]: row["licenses"] for row in actual
    } == expected


def reference_matches(text):
    """Return the highest containment for each matched license by comparing the full text with every template."""
    matches, best_scores = [], {}
    for license_def in LICENSES:
        for template in license_def.wordings:
            shared = shingles(template) & shingles(text)
            keywords = set(
                split_words(f"{license_def.name} {license_def.marks}")
            ) & set(split_words(template))
            if (
                containment := len(shared) / len(shingles(template))
            ) >= 0.8 and keywords <= set().union(*shared):
                matches.append((license_def, shared, containment))
    for license_def, shared, containment in matches:
        larger = [
            other
            for lic, other, _ in matches
            if lic.family == license_def.family and len(other) > len(shared)
        ]
        if not any(containment < 1 or shared <= other for other in larger):
            best_scores[license_def.name] = max(
                containment, best_scores.get(license_def.name, 0)
            )
    return best_scores


def test_results_for_edited_notices_match_brute_force(spark):
    rng, texts = Random(0), []
    for words in [
        split_words(template)
        for license_def in LICENSES
        for template in license_def.wordings
    ] * 3:
        pos = rng.randrange(len(words))
        texts.append(
            " ".join(
                [
                    *words[:pos],
                    *rng.choice([[], ["other"], ["9.9"]]),
                    *words[pos + rng.randrange(2) :],
                ]
            )
        )
    expected = {
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text).items()
    }
    actual = collect_rows(licenses.find_licenses(documents(spark, enumerate(texts))))
    assert {
        row.pick("doc_id license containment") for row in actual
    } == expected and len(expected) > len(texts) / 3


def test_rejects_template_too_short_to_guarantee_detection(spark):
    with pytest.raises(ValueError, match="might miss 'MIT License'"):
        licenses.scan_licenses(
            documents(spark, []),
            [License("MIT", "MIT", "permissive", ("MIT License",))],
        )
