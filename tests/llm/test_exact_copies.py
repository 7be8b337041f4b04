import hashlib
from collections import defaultdict

from skuforge.llm.exact_copies import exact_copies, without_exact_copies


def test_groups_equal_a_brute_force_comparison(spark):
    long = " ".join(f"word{i}" for i in range(9000))
    texts = ["a", "a", "A", "a ", "", None, long, long, long[:-1], "x" * 20000, "x" * 20000, long[5:], "\U0001F600é\n", "\U0001F600é\n"]
    docs = spark.createDataFrame([(i, t, "b", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, recipe string, kept int")
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = {r.doc_id: r for r in exact_copies(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            r = rows[i]
            assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), i == max(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in exact_copies(docs).collect()) == [(0, 1, True), (1, 2, True), (2, 1, True), (2, 1, True)]
    assert without_exact_copies(docs).count() == 4


def test_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_own_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "mine"), (2, "a", "yours")], "doc_id bigint, text string, text_sha256 string")
    assert [tuple(r) for r in without_exact_copies(docs).collect()] == [(2, "a", "yours")]
