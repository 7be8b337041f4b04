"""Language-model losses against a plain computation of the same two models."""

import math
from collections import Counter

from skuforge.llm.domain_loss import loss_differences

SCHEMA = "doc_id bigint, text string, block string, gram int"
TEXTS = {
    1: "the cat sat on the mat", 2: "the dog sat on the log", 3: "buy cheap pills now", 4: "buy cheap watches now",
    5: "", 6: None, 7: "The Cat İs Here", 8: "a" * 5000, 9: "the mat",
}


def test_equals_plain_models(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS.items()], SCHEMA)
    target = spark.createDataFrame([(1,), (2,), (2,), (None,), (77,)], "doc_id bigint")
    got = {r.doc_id: r for r in loss_differences(docs, target).collect()}
    assert got.keys() == TEXTS.keys()

    def grams(text):
        text = "\n" * 4 + (text or "").lower()
        return [(text[i - 4 : i], text[i]) for i in range(4, len(text))]

    corpus = Counter(g for t in TEXTS.values() for g in grams(t))
    inside = Counter(g for i in (1, 2) for g in grams(TEXTS[i]))
    share = sum(len(TEXTS[i]) for i in (1, 2)) / sum(len(t or "") for t in TEXTS.values())

    def loss(counts, scale, gram):
        after = [g for g in corpus if g[0] == gram[0]]
        return -math.log((counts[gram] * scale + 1) / (sum(counts[g] for g in after) * scale + len(after)))

    for i, text in TEXTS.items():
        own = grams(text)
        assert got[i].n_tokens == len(own)
        for column, counts, scale in (("target_loss", inside, 1), ("corpus_loss", corpus, share)):
            want = sum(loss(counts, scale, g) for g in own) / max(len(own), 1)
            assert abs(got[i][column] - want) < 1e-4
    assert got[9].loss_difference < 0 < got[3].loss_difference


def test_no_texts_or_no_target(spark):
    none = spark.createDataFrame([], "doc_id bigint")
    assert loss_differences(spark.createDataFrame([], SCHEMA), none).collect() == []
    rows = loss_differences(spark.createDataFrame([(1, "abc", "x", 1)], SCHEMA), none).collect()
    assert len(rows) == 1 and rows[0].n_tokens == 3 and math.isfinite(rows[0].loss_difference)
