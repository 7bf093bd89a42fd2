"""Test license expression parsing and the detection of SPDX tags and license notices."""

import re
from random import Random

import pytest

from fieldwright.llm.license_expressions import evaluate_postfix, to_postfix
from fieldwright.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    documents,
    collect_ordered_column,
)


def tokens(expression):
    return re.findall(r"[()]|[^\s()]+", expression)


@pytest.mark.parametrize(
    "expression, postfix, restriction",
    [
        ("MIT", "mit", 0.1),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", "mit gpl-3 cc-by-nc AND OR", 0.1),
        ("(MIT or GPL-3.0+) and CC-BY-NC-4.0", "mit gpl-3 OR cc-by-nc AND", 0.9),
        (
            "GPL-2.0 WITH LLVM-exception AND ISC",
            "gpl-2 llvm-exception WITH isc AND",
            0.4,
        ),
        ("GPL-2.0 WITH Other-exception", "gpl-2 other-exception WITH", 0.6),
        ("((CC0-1.0))", "cc0", 0.0),
        ("LicenseRef-Mine", "licenseref-mine", 0.7),
        ("MIT see the file OR ask", "mit", 0.1),
        ("MIT) and more", "mit", 0.1),
    ],
)
def test_parses_and_evaluates_expressions(expression, postfix, restriction):
    assert to_postfix(tokens(expression)) == postfix.split()
    assert evaluate_postfix(postfix.split())[0] == restriction


@pytest.mark.parametrize(
    "expression", ["", "OR MIT", "MIT OR", "(MIT", "()", "MIT AND AND ISC"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        to_postfix(tokens(expression))


def test_assigns_labels_and_restrictions(spark):
    expected = {
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": (
            ["apache-2", "mit"],
            0.1,
        ),
        "<!-- SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note-->": (
            ["gpl-2"],
            0.4,
        ),
        "SPDX-License-Identifier: MIT.\nspdx-license-identifier: MPL-2.0": (
            ["mit", "mpl-2"],
            0.4,
        ),
        "SPDX-License-Identifier: MIT OR\nISC": (["unknown"], 0.7),
        "Under the MIT License, or else the GNU General Public License": (
            ["gpl", "mit"],
            0.1,
        ),
        "Under the MIT License. Pictures: CC BY-NC-SA 4.0": (
            ["cc-by-nc-sa", "mit"],
            0.9,
        ),
        "the GNU General Public\nLicense, version 3": (["gpl-3"], 0.6),
        "© 2020. ALL RIGHTS RESERVED": (["proprietary"], 1.0),
        "Creative Commons Attribution Non-Commercial 4.0": (["cc-by-nc"], 0.9),
        "Creative Commons Attribution-NoDerivs 3.0": (["cc-by-nd"], 0.9),
        "Creative Commons Attribution-Share Alike 3.0": (["cc-by-sa"], 0.6),
        "Creative Commons Attribution – NoDerivs – NonCommercial": (
            ["cc-by-nc-nd"],
            0.9,
        ),
        "CC BY-ND 3.0": (["cc-by-nd"], 0.9),
        "CC BY 2.5, sent with cc by mail": (["cc-by"], 0.1),
        "All rights reserved.\nRedistribution and use in source and binary forms": (
            ["bsd"],
            0.1,
        ),
        "All rights reserved.\nSPDX-License-Identifier: MIT": (["mit"], 0.1),
        "All rights reserved. SPDX-License-Identifier: Mine": (
            ["mine", "proprietary"],
            1.0,
        ),
        "SPDX-License-Identifier: MIT and is maintained by us": (["mit"], 0.1),
        "SPDX-License-Identifier: MIT and isc and Odd-1.0 or": (
            ["isc", "mit", "odd-1"],
            0.7,
        ),
        "thunder the mit licensee, acc by nc": ([], 0.0),
        "This text ends in all rights": ([], 0.0),
        "reserved, and the next one starts so": ([], 0.0),
        None: ([], 0.0),
    }
    results = collect_ordered_column(
        scan_licenses(documents(spark, list(expected)).coalesce(1)), "licenses"
    )
    assert [(r["labels"], r["restriction"]) for r in results] == list(expected.values())


def test_notice_matches_equal_brute_force_search(spark):
    rng = Random(1)
    fragments = [*NOTICES, *["cc by", "the", "é", "Under THE mit-License", "2.0"] * 15]
    texts = [rng.choice(" ,\n_é").join(rng.choices(fragments, k=9)) for _ in range(900)]
    texts += EDGE_CASE_TEXTS
    for text, result in zip(
        texts,
        collect_ordered_column(scan_licenses(documents(spark, texts)), "licenses"),
    ):
        words = alphanumeric_words(text)
        normalized_text = " ".join(words)
        expected = [
            (start, phrase)
            for phrase in NOTICES
            if phrase in normalized_text
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        assert result["n_words"] == len(words)
        assert sorted((m["word"], m["phrase"]) for m in result["matches"]) == sorted(
            expected
        )


def test_supports_custom_notices_and_restrictions(spark):
    docs_df = documents(spark, ["Tous droits réservés."])
    (result,) = collect_ordered_column(
        scan_licenses(docs_df, {"tous droits réservés": "x"}, {"x": 0.5}), "licenses"
    )
    assert (result["labels"], result["restriction"]) == (["x"], 0.5)
