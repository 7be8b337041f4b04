"""Shared passages: found wherever they stand, kept once, and clean texts left alone."""

import random

from skuforge.llm.passages import repeated_passages, without_repeated_passages

SCHEMA = "doc_id bigint, text string, start string, cuts int"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def test_shared_passages_are_cut_once(spark):
    draw = random.Random(1)
    shared = [prose(draw, 55) for _ in range(8)]
    rows = [(i, prose(draw, 40 + i) + " " + shared[i % 8] + " " + prose(draw, 70), "x", 1) for i in range(40)]
    clean = [(100 + i, prose(draw, 200), "x", 1) for i in range(10)]
    line = prose(draw, 60)
    odd = [(200, None, "x", 1), (201, "", "x", 1), (202, "short", "x", 1), (203, f"{line}\n{line}", "x", 1), (None, shared[0], "x", 1), (204, "ab " * 3000, "x", 1)]
    docs = spark.createDataFrame(rows + clean + odd, SCHEMA)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(8, 40))
    texts = {i: t for i, t, _, _ in rows}
    for r in found:
        assert r.keep_doc_id == r.doc_id % 8
        assert texts[r.doc_id][r.start : r.end] in shared[r.doc_id % 8]
    kept = without_repeated_passages(docs)
    assert kept.columns == docs.columns
    after = {r.doc_id: r.text for r in kept.collect()}
    before = {i: t for i, t, _, _ in rows + clean + odd}
    assert after.keys() == before.keys()
    for i in before:
        assert (after[i] == before[i]) == (i not in range(8, 40))


def test_passages_are_cut_to_their_ends_and_no_further(spark):
    draw = random.Random(5)
    rows, cuts = [], {}
    for i in range(30):
        one, two = prose(draw, 50 + i), prose(draw, 50 + 3 * i)
        own = [" ".join([word] * 8) for word in ("klmno", "lmk", "mmkl", "uvwx", "zyxw", "xzuy")]
        rows.append((i, f"{own[0]} {one}. {own[1]} {two} {own[2]}", "x", 1))
        rows.append((100 + i, f"{own[3]} {one}, {own[4]} {two}! {own[5]}", "x", 1))
        cuts[100 + i] = f"{own[3]} , {own[4]} ! {own[5]}"
    whole = prose(draw, 90) + "."
    rows += [(300, whole, "x", 1), (301, whole, "x", 1)]
    left = {r.doc_id: r.text for r in without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert left == {i: cuts.get(i, text) for i, text, _, _ in rows if i != 301}


def test_edited_passage_is_found(spark):
    draw = random.Random(2)
    words = prose(draw, 200).split()
    edited = words.copy()
    edited[100] = edited[100] + "x"
    docs = spark.createDataFrame([(1, " ".join(words), "x", 1), (2, " ".join(edited), "x", 1)], SCHEMA)
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {2}
    assert sum(r.end - r.start for r in found) > 0.7 * len(" ".join(words))


def test_copy_goes_and_empty_table(spark):
    text = prose(random.Random(3), 90)
    docs = spark.createDataFrame([(1, text, "x", 1), (2, text, "x", 1)], SCHEMA)
    left = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert left[1] == text and len(left.get(2, "")) < len(text) / 2
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
