"""Toxicity: a pair of terms is toxic together though neither is alone."""

import random

from skuforge.llm.toxicity import fit, score_toxicity

SCHEMA = "doc_id bigint, text string, toxic int, score string"


def rows_of(draw, count, start=0):
    rows = []
    for i in range(count):
        words = draw.choices(["river", "stone", "green", "walks", "under", "light"], k=12)
        # Made-up marker words: only both together make a text toxic.
        signs = draw.choice([[], ["zorble"], ["quanx"], ["zorble", "quanx"]])
        words[3:3] = signs
        rows.append((start + i, " ".join(words), int(len(signs) == 2), "x"))
    return rows


def test_learns_pairs_of_terms(spark):
    draw = random.Random(5)
    model = fit(spark.createDataFrame(rows_of(draw, 1500), SCHEMA))
    held_out = rows_of(draw, 300, 5000)
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(held_out, SCHEMA), model).collect()}
    assert sum(got[i].predicted == toxic for i, _, toxic, _ in held_out) >= 290
    odd = [(1, None, None, "x"), (1, None, None, "x"), (2, "", 1, "x"), (3, "river " * 40_000, 0, "x")]
    scored = score_toxicity(spark.createDataFrame(odd, SCHEMA), model).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 for r in scored)


def test_without_labels(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = fit(none)
    assert score_toxicity(none, model).collect() == []
    assert score_toxicity(spark.createDataFrame([(1, "a", None, "x")], SCHEMA), model).first().predicted == 0
