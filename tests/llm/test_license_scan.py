"""Licence detection: plain names against a search word by word, and the stronger rule of each passage."""

from __future__ import annotations

import re

import pytest

from searchlens.llm.license_rules import NAMES, SENTENCES, build_rules
from searchlens.llm.license_scan import by_keyword, scan, scan_licenses

GROUPS = by_keyword(build_rules())


def kept(text: str) -> set[str]:
    return {d["label"] for d in scan(text.encode(), GROUPS)[1] if d["kept"] and not d["fixed"]}


def test_there_are_hundreds_of_rules_with_keywords():
    rules = build_rules()
    assert len(rules) > 300 and all(rule.keyword.strip() for rule in rules)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
    ("licensed under the terms of the GNU Lesser General Public License, version 2.1 or later", {"lgpl-2.1"}),
    ("# SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
    ("Released under the MIT License.", {"mit"}),
    ("the MIT License or the Apache License, Version 2.0", {"mit", "apache-2.0"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", {"bsd"}),
    ("an artistic view of mit and gpl", set()),
    ("", set()),
])
def test_strongest_rule_explains_a_passage(text, labels):
    assert kept(text) == labels


def test_keywords_are_part_of_what_their_sentences_match():
    for _, _, keyword, pattern in SENTENCES:
        plain = re.sub(r"\(\?:([^()|]*)(\|[^()]*)?\)\??", r"\1", pattern).replace("?", "")
        assert keyword in plain or keyword in pattern, keyword


def test_names_equal_word_by_word_search(spark):
    texts = {
        1: "CC BY cc-by CC\nBY x MIT License MIT LICENSE, gnu general public license",
        2: "Apache\tLicense éapache license apache licenseé",
        3: None, 4: "", 5: " .\n", 6: "word " * 200_000 + "cc by " * 500, 7: "cc by",
    }
    rows = [(i, t, "clashes") for i, t in texts.items()] + [(7, "cc by", "again")]
    for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        want = [(i, label) for i in range(len(words)) for name, label in NAMES.items() if words[i : i + len(name.split())] == name.split()]
        assert r.n_words == len(words)
        assert [(d.start, d.label) for d in r.licenses if d.fixed] == want
        assert all(d.kept for d in r.licenses if d.fixed)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).columns == ["doc_id", "text", "n_words", "licenses"]
