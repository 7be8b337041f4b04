import os

from pyspark.sql import functions as F

from skuforge.llm.language import document_languages, fit, identify, in_known_language
from skuforge.llm.storage import sampled


def test_held_out_documents_are_recognised(spark, data_root):
    rows = document_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out")
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    right = rows.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    # Labelled lines made up for the test.
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "123 !!", 0), (4, "the dog", 0), (4, "the dog", 0), (5, "le chien " * 30000, 0)], "doc_id bigint, text string, score int")
    rows = sorted((r.doc_id, r.lang_pred, r.score) for r in identify(docs, fit(known)).collect())
    assert [r[:2] for r in rows] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "fr")]
    assert all(0 <= r[2] <= 1 for r in rows)
    assert identify(docs.limit(0), fit(known)).count() == 0
    assert {r.lang_pred for r in identify(docs, fit(known.limit(0))).collect()} == {"und"}


def test_documents_keep_their_columns_and_strangers_go(spark):
    """Lines made up for the test, in a table whose own columns have the names of results."""
    lines = ["the cat and the dog went home with the other cats", "le chat et le chien sont dans la maison avec les autres", "кошка и собака пошли домой", "...", None]
    lines = [line and " ".join([line] * 20) for line in lines]
    rows = [(i, lines[i % 5], "en" if i % 5 == 0 else "fr" if i % 5 == 1 else None, 7.0, "mine", "own", "kept") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, lang_pred string, kept_text string, row string")
    assert sorted(in_known_language(docs).collect()) == sorted(r for r in docs.collect() if r.doc_id % 5 < 2)
    nameless = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id % 5 for r in in_known_language(nameless).collect()} == {0, 1, 2}


def test_missing_and_equal_texts_do_not_crowd_a_sample(spark):
    rows = spark.range(100_000).selectExpr("id doc_id", "if(id % 3 = 0, null, if(id % 3 = 1, 'same', string(id))) text")
    drawn = sampled(rows, 5000)
    assert 4500 < drawn.count() < 5500 and 1400 < drawn.where("text is null").count() < 1950
