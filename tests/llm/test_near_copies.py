"""Near copies: classes against a full comparison, and one document of each class stays."""

import random

import numpy as np

from skuforge.llm.near_copies import band_keys, near_copies, sample_tables, without_near_copies

SCHEMA = "doc_id bigint, text string, node int, keys string"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def test_classes(spark):
    draw = random.Random(4)
    bases = [prose(draw, 300) for _ in range(20)]
    rows = []
    for i in range(120):
        words = bases[i % 20].split()
        if i >= 20:
            words[draw.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words), 1, "x"))
    shared = prose(draw, 40)
    clean = [(500 + i, prose(draw, 150) + " " + shared, 1, "x") for i in range(30)]
    odd = [(900, None, 1, "x"), (901, "", 1, "x"), (902, "one", 1, "x"), (903, "!!", 1, "x"), (903, "!!", 1, "x"), (904, "long " * 30_000, 1, "x"), (None, "one", 1, "x")]
    docs = spark.createDataFrame(rows + clean + odd, SCHEMA)
    got = {r.doc_id: r for r in near_copies(docs).collect()}
    assert got.keys() == {r[0] for r in rows + clean + odd} - {None}
    for i in range(120):
        assert (got[i].class_id, got[i].class_size, got[i].kept) == (i % 20, 6, i < 20)
    for i in [r[0] for r in clean] + [900, 902, 903, 904]:
        assert got[i].class_id == i
    assert got[901].class_id == 900
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(20), *(r[0] for r in clean), 900, 902, 903, 904, None}
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_at_the_threshold_meet_in_two_bands():
    pairs, common, own = 4000, 80, 10
    draw = np.random.default_rng(6).integers(0, 1 << 64, (pairs, common + 2 * own), np.uint64)
    first = np.arange(pairs + 1) * (common + own)
    keys = [band_keys(side.ravel(), np.ones(side.size), first, sample_tables()) for side in (draw[:, : common + own], np.delete(draw, np.s_[common : common + own], 1))]
    missed = ((keys[0] == keys[1]).sum(1) < 2).sum()
    assert missed <= pairs / 400
