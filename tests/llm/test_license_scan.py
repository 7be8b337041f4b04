import random
import re

import pytest

from skuforge.llm.license_rules import build_rules
from skuforge.llm.license_scan import PHRASES, Scanner, license_scan, spaced_words, without_contained

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, labels string, score int"


def plainly(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, labels = [], set()
    for label, phrase in PHRASES.items():
        phrase = phrase.decode().split()
        found = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        starts += found
        labels |= {label} if found else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "BY-", "cc by", "General Public\nLicense", "general", "public", "license", "All rights", "reserved", "reservedé", "é", "İ", "4.0", "日本", "_", "\x00"]
    texts = [None, "", " ", "...", "cc-by" * 3, "all rights reserved " * 50000]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", "", ", "]) for _ in range(rng.choice([2, 9, 40]))) for _ in range(400)]
    rows = [(i, t, "mine", 1) for i, t in enumerate(texts)] + [(3, "...", "mine", 1)]
    got = license_scan(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id, *plainly(texts[r.doc_id])) for r in got) == sorted(tuple(r)[:6] for r in got)
    assert len(got) == len(rows)
    for r in got:
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert r.labels == ",".join(sorted(set(r.labels.split(","))))


def test_no_rows(spark):
    assert license_scan(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", {"mit"}),
    ("Licensed under the Apache License, Version 2.0.", {"apache-2.0"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl-3.0"}),
    ("the GNU Lesser General Public License v2.1 or later", {"lgpl-2.1"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc-4.0"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", {"bsd"}),
    ("Copyright (c) 2019 Someone. All rights reserved.", {"copyright", "reserved"}),
    ("A driving licence costs money, and the public was told so.", set()),
    ("We submit licenses to the committee by hand.", set()),
])
def test_known_notices(text, labels):
    assert set(Scanner(build_rules()).scan(spaced_words(text))) == labels


def test_every_signature_stands_behind_its_keywords():
    """No signature matches in a text that its keywords would have kept from it."""
    scanner = Scanner(build_rules())
    assert len(scanner.rules) > 300
    rng = random.Random(5)
    words = sorted({w for r in scanner.rules for w in re.findall("[a-z0-9]+", r.pattern.pattern.decode())})
    names = ["general public license", "cc by", "creative commons attribution", "licensed under the", "version", "2 0", "non commercial", "share alike", "gnu lesser"]
    for _ in range(3000):
        text = (" " + " ".join(rng.choice(names + words[:40]) for _ in range(6)) + " ").encode()
        for rule in scanner.rules:
            if rule.pattern.search(text):
                assert any(k in text for k in rule.keywords), (rule.label, text)


def test_contained_detections_go():
    rng = random.Random(6)
    for _ in range(300):
        found = [(a := rng.randrange(9), a + rng.randrange(1, 6), rng.randrange(1, 4), str(i)) for i in range(7)]
        covers = lambda e, d: e[0] <= d[0] and e[1] >= d[1] and e[2] >= d[2]
        expected = {d for i, d in enumerate(found) if not any(covers(e, d) and (not covers(d, e) or j < i) for j, e in enumerate(found) if i != j)}
        assert set(without_contained(found)) == expected
