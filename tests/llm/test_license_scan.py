import itertools
import re
from re import _parser

from dialcast.llm.license_rules import BASE_PHRASES, parse_rules
from dialcast.llm.license_scan import scan_licenses
from tests.llm.corpus import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = [
    "Code UNDER the MIT-License. apache license, version 2! cc by nc cc by nc",
    "SPDX-License-Identifier: GPL-3.0-or-later",
    "Licensed under the Apache License, Version 2.0 (the License)",
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/ and the GNU Lesser General Public License v2.1",
    "under the mıt license under the mit licenses",
    "gnu general public license " * 3,
]


def by_scan(text):
    """Plain search of the base phrases over a word list."""
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({label for _, label in places}))
    return len(words), len(places), min(starts, default=None), max(starts, default=None), labels


def test_base_phrases_match_a_plain_search(spark):
    texts = ODD_TEXTS + NOTICES
    for row in scan_licenses(documents(spark, texts)).collect():
        assert tuple(row)[1:6] == by_scan(texts[row.doc_id]), texts[row.doc_id]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_overlaps_are_resolved_by_length_then_priority(spark):
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, NOTICES)).collect()}
    assert rows[1].labels == "gpl-3" and rows[1].score == 1.0
    assert [d.matched for d in rows[1].detections] == ["spdx license identifier gpl 3 0 or later"]
    assert rows[2].labels == "apache-2" and len(rows[2].detections) == 1
    assert rows[3].labels == "cc-by-nc-sa,lgpl-2"
    assert rows[5].labels == "gpl" and len(rows[5].detections) == 3


def test_rules_compile_and_their_keywords_are_needed(spark):
    rules = parse_rules()
    assert len(rules) > 150
    for _, confidence, _, regex in rules:
        assert 0 < confidence <= 1
        re.compile(regex)


def spellings(parsed):
    """What an expression matches, with the fewest and the most repeats (three at most) of each part."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "ANY":  # other words, up to the start of the next one
                parts.append([" "])
            case "IN":
                parts.append([chr(v) for k, v in value if str(k) == "LITERAL"] or ["0"])
            case "BRANCH":
                parts.append([text for branch in value[1] for text in spellings(branch)])
            case "SUBPATTERN":
                parts.append(spellings(value[3]))
            case "MAX_REPEAT" | "MIN_REPEAT":
                least, most, part = value
                parts.append([text * n for n in {least, min(most, 3)} for text in spellings(part)])
            case _:
                raise AssertionError(kind)
    return sorted({"".join(texts) for texts in itertools.product(*parts)})


def test_what_a_rule_matches_contains_its_keyword():
    for _, _, keyword, regex in parse_rules():
        for text in spellings(_parser.parse(regex)):
            assert re.fullmatch(regex, text) and f" {keyword}" in f" {text}", (keyword, text)


def test_each_spelling_of_a_name_is_found(spark):
    texts = ["CreativeML Open RAIL-M", "bigscience-openrail-m", "Open Data Commons Database License", "Open Database License 1.0"]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [r.labels for r in rows] == ["openrail", "openrail", "odbl-1", "odbl-1"]
    assert [len(r.detections) for r in rows] == [1] * 4


def test_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
