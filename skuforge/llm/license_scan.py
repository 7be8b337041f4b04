"""Finds licenses, copyright notices and terms of use in texts by ordered signatures."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skuforge.llm.license_rules import CERTAINTY, Rule, build_rules
from skuforge.llm.storage import read, slices, texts_of

# A word is a longest run of digits, letters and characters outside ASCII; A-Z are read as a-z.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SPACES = re.compile(rb" {2,}")

# Phrases that are always reported, even inside a longer detection.
PHRASES = {"cc-by": b" cc by ", "gpl": b" general public license ", "reserved": b" all rights reserved "}

SCHEMA = "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def spaced_words(text: str) -> bytes:
    """The words in lower case with one space before and behind each."""
    return SPACES.sub(b" ", b" " + text.encode().translate(WORDS) + b" ")


def phrase_starts(words: bytes, phrase: bytes) -> Iterator[int]:
    """Where a phrase stands, overlapping places included."""
    at = words.find(phrase)
    while at >= 0:
        yield at
        at = words.find(phrase, at + 1)


class Scanner:
    """Runs the signatures whose keywords a text holds and resolves overlaps between them."""

    def __init__(self, rules: list[Rule]):
        self.by_keyword: dict[bytes, list[int]] = {}
        self.rules = rules
        for i, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword, []).append(i)

    def detections(self, words: bytes) -> list[tuple[int, int, int, str]]:
        """All matches as (start, end, priority, label)."""
        gated = {i for keyword, found in self.by_keyword.items() if keyword in words for i in found}
        return [(*m.span(), self.rules[i].priority, self.rules[i].label) for i in sorted(gated) for m in self.rules[i].pattern.finditer(words)]

    def scan(self, words: bytes) -> dict[str, int]:
        """Labels of the detections that remain, each with its highest priority."""
        labels: dict[str, int] = {}
        for *_, priority, label in without_contained(self.detections(words)):
            labels[label] = max(priority, labels.get(label, 0))
        return labels


def without_contained(detections: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Drop every detection that lies within another one of the same or a higher priority.

    Of detections with the same place the higher priority stays, and of equal ones the first.
    """
    kept, furthest = [], {}
    for found in sorted(detections, key=lambda d: (d[0], -d[1], -d[2])):
        _, end, priority, _ = found
        if not any(reach >= end for level, reach in furthest.items() if level >= priority):
            kept.append(found)
        furthest[priority] = max(end, furthest.get(priority, 0))
    return kept


def _scan_text(scanner: Scanner, text: str) -> tuple:
    words = spaced_words(text)
    starts = {label: list(phrase_starts(words, phrase)) for label, phrase in PHRASES.items() if phrase in words}
    places = [at for found in starts.values() for at in found]
    first, last = (words.count(b" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    labels = scanner.scan(words)
    score = 1.0
    for priority in labels.values():
        score *= 1 - CERTAINTY[priority]
    return words.count(b" ") - 1, len(places), first, last, ",".join(sorted(starts)), ",".join(sorted({*starts, *labels})), 1 - score


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner(build_rules())
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            part = batch.slice(row, 1000)
            texts = texts_of(part)
            for start, end in slices(texts):
                found = [_scan_text(scanner, text) for text in texts[start:end]]
                columns = [part.column("doc_id").slice(start, end - start), *zip(*found)]
                types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names=names)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: how many words and license phrases it has, and the licenses it names.

    Columns: doc_id, n_words, n_base (places of PHRASES), first_word and last_word
    (the first and last of these places in words from 0, null without one),
    base_labels (of the phrases), labels (of the phrases and of all signatures that
    no stronger or longer one covers), score (0 to 1, how surely the text speaks of
    a license). Labels are sorted and joined by commas.

    The whole text is read; null counts as empty, and punctuation and line ends
    between words make no difference. Repeated rows are scanned each for itself.
    Other columns are ignored; an empty table gives no rows.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(_scan_batches, SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses and notices in all ``documents``."""
    return license_scan(read(spark, data_dir, "documents"))
