"""Tests for license scanning. Notices are embedded in synthetic prose, and some are intentionally altered."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_prose, table
from wardflow.llm.license_templates import TEMPLATES
from wardflow.llm.licenses import LicenseRules, LicenseScanner, scan_licenses

SCANNER = LicenseScanner(LicenseRules())


@pytest.mark.parametrize("name", TEMPLATES)
def test_each_template_matches_only_its_license_at_any_position(name):
    rng = random.Random(name)
    for template in TEMPLATES[name]:
        for prefix, suffix in [
            ("", ""),
            *[
                (f"{generate_prose(rng, 'bb')}\n", f". {generate_prose(rng)}")
                for _ in range(5)
            ],
        ]:
            (notice,) = SCANNER.scan(prefix + template + suffix)
            assert (notice.license, notice.start, notice.end) == (
                name,
                len(prefix),
                len(prefix + template),
            )
            assert (notice.similarity, notice.missing, notice.added) == (1, [], [])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("# LICENCED under the\n# Apache Licence (v2.0)", ("Apache-2.0", [], [])),
        ("This is distributed under the MIT license.", ("MIT", ["released"], [])),
        (
            "Licensed under the terms of the Apache License, Version 2.0",
            ("Apache-2.0", [], ["the", "terms", "of"]),
        ),
        (
            "It is licensed under the GNU General Public License 3.0",
            ("GPL-3.0", ["version"], []),
        ),
    ],
)
def test_fuzzy_matches_report_missing_and_added_words(text, expected):
    assert [
        (notice.license, notice.missing, notice.added) for notice in SCANNER.scan(text)
    ] == [expected]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1",
        "This is not released under the MIT License",
        "Released under the Acme License",
        "Some rights reserved",
        "All seats are reserved for those with a fishing license, by permission of the domain.",
    ],
)
def test_ignores_unknown_licenses_negations_and_incidental_mentions(text):
    assert SCANNER.scan(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License",
            ["CC-BY-SA-4.0"],
        ),
        (
            "This is free and unencumbered software released to the public",
            ["Unlicense"],
        ),
        (
            "Licensed under the GNU General Public License, or at your option only its version 3",
            ["GPL-3.0"],
        ),
        ("This is not released under CC BY-NC 4.0", []),
        (
            "Text is no longer available under the Creative Commons Attribution-ShareAlike 4.0 License",
            [],
        ),
        ("Released under CC BY-NC 2.5", []),
    ],
)
def test_reworded_notices_are_classified_by_license_terms(text, expected):
    (notices,) = SCANNER.scan_all(pa.array([text]))
    assert [notice.license for notice in notices] == expected


@pytest.mark.parametrize("name", TEMPLATES)
def test_anchored_scan_matches_exhaustive_scan(name):
    vocabulary = {
        word
        for templates in TEMPLATES.values()
        for word in re.findall(r"[A-Za-z]+|\d[\d.]*", " ".join(templates))
    }
    rng, texts = random.Random(name), []
    for template in TEMPLATES[name] * 20:
        mutated_words = [
            rng.choices([word, "", "other", f"{word} other"], [12, 1, 1, 1])[0]
            for word in template.split()
        ]
        texts.append(" ".join(mutated_words))
    exhaustive_scanner = LicenseScanner(LicenseRules(cues=sorted(vocabulary)))
    expected = [
        [notice.license for notice in exhaustive_scanner.scan(text)] for text in texts
    ]
    assert [name] in expected
    assert [
        [notice.license for notice in notices]
        for notices in SCANNER.scan_all(pa.array(texts))
    ] == expected


def test_scans_full_text_of_every_row(spark):
    long_text = f"All rights reserved. {'word ' * 100_000} Licensed under CC BY-NC 4.0. ALL RIGHTS RESERVED"
    rows = [
        (None, long_text),
        *enumerate(EDGE_CASE_TEXTS),
        *[(99, "Released under the MIT Licence")] * 2,
    ]
    docs = table(spark, TEXT_SCHEMA, rows).withColumn("licenses", F.lit("old"))
    assert collect_sorted_rows(
        scan_licenses(docs).select("doc_id", "licenses", "notices.license")
    ) == [
        (
            None,
            ["All-Rights-Reserved", "CC-BY-NC-4.0"],
            ["All-Rights-Reserved", "CC-BY-NC-4.0", "All-Rights-Reserved"],
        ),
        *[(row, [], []) for row in range(len(EDGE_CASE_TEXTS))],
        *[(99, ["MIT"], ["MIT"])] * 2,
    ]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_custom_templates_require_cue_word():
    templates = {"Staff-Only": ["For the eyes of our staff only"]}
    with pytest.raises(ValueError, match="cue"):
        LicenseRules(templates)
    (notice,) = LicenseScanner(LicenseRules(templates, cues=["eyes"])).scan(
        "Note: for the eyes of our staff only."
    )
    assert notice.license == "Staff-Only"
    assert notice.saved_bytes > 10
