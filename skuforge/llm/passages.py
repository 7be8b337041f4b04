"""Passages that several documents share, found by MinHash banding of short paragraphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.linking import link_buckets
from skuforge.llm.storage import discard, read, saved, slices, texts_of
from skuforge.llm.words import WordHasher, mix, shingles

SHINGLE = 5
WORDS = 20  # words of a paragraph
REACH = 31  # of so many paragraphs in a row, each band takes the one with the least hash
BANDS = 2
SIMILAR = 0.8
END_SCHEMA = "doc_id bigint, after boolean, at int, words array<bigint>, edges array<int>, nexts array<int>"
UNIT_SCHEMA = "doc_id bigint, key bigint, content bigint, start int, end int"


def sliding(values: np.ndarray, size: int, combine: np.ufunc) -> np.ndarray:
    """``combine`` over each element and the ``size - 1`` after it; the end of the array counts as nothing."""
    out, width = values.copy(), 1
    while width < size:
        step = min(width, size - width)
        out[:-step] = combine(out[:-step], out[step:])
        width += step
    return out


def paragraphs(hasher: WordHasher, texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each band the chosen paragraphs: text, band key, hash of the content, first and end character.

    A paragraph is any run of 20 words. Each band orders them by a hash of their first
    five words and takes the least of every 31 in a row, so two texts that share 50
    words or more, wherever they stand, have a paragraph in common in every band. The
    band key holds the first and the last five words.
    """
    running, first, end, starts = hasher.spans(texts)
    found, runs = shingles(hasher.between(running, first, end), starts, SHINGLE)
    counts = np.maximum(np.diff(starts) - WORDS + 1, 0)
    total = int(counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    a = runs[:-1][text] + nth
    word = starts[:-1][text] + nth
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])[text]
    content = np.zeros(total, np.uint64)
    for k in range(0, WORDS, SHINGLE):
        content = mix(content + found[a + k])
    # Behind each text stand values that are never the least, so that no choice depends on the next text.
    place = np.arange(total) + text * REACH
    for band in range(BANDS):
        seed = np.uint64(0x9E3779B97F4A7C15 * (band + 1) & (1 << 64) - 1)
        order = mix(found[a] ^ seed)
        padded = np.full(total + len(texts) * REACH + REACH, np.iinfo(np.uint64).max)
        padded[place + REACH] = order
        least = sliding(padded, REACH, np.minimum)
        least[least == np.iinfo(np.uint64).max] = 0
        # The greatest of the least values of all runs that a paragraph is in is its own only if it was chosen.
        chosen = np.flatnonzero(sliding(least, REACH, np.maximum)[place + 1] == order)
        key = mix(order[chosen] + found[a[chosen] + WORDS - SHINGLE])
        w = word[chosen]
        yield text[chosen], key, content[chosen] ^ seed, first[w] - begins[chosen], end[w + WORDS - 1] - begins[chosen]


def paragraph_rows(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, key, content, start, end) of the chosen paragraphs of all bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                for text, key, content, start, end in paragraphs(hasher, texts[a:b]):
                    ids = batch.column("doc_id").slice(a, b - a).take(pa.array(text))
                    columns = [ids, pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "content", "start", "end"])

    return docs.mapInArrow(run, UNIT_SCHEMA)


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words next to places (doc_id, after, at): the 31 that follow or, where ``after`` is false, precede them.

    ``words`` holds their hashes from the place outward; if the text ends there, what stands
    beyond its last word counts as one more. With n of them taken in, a passage reaches to
    ``edges[n]``, and the next word behind it starts at ``nexts[n]``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts, places = texts_of(batch), batch.column("places").to_pylist()
            for a, b in slices(texts):
                running, first, end, starts = hasher.spans(texts[a:b])
                words, begin, rows = hasher.between(running, first, end).view(np.int64), 0, []
                for i in range(a, b):
                    lo, hi, size = int(starts[i - a]), int(starts[i - a + 1]), len(texts[i])
                    for place in places[i]:
                        at = begin + place["at"]
                        if place["after"]:
                            w = lo + int(np.searchsorted(first[lo:hi], at))
                            near = slice(w, min(w + REACH, hi))
                            found, edges, closes = words[near].tolist(), end[near].tolist(), near.stop == hi
                            nexts = [*first[near].tolist(), begin + size if closes else int(first[near.stop])]
                            rest = (edges[-1] if edges else at, begin + size)
                        else:
                            w = lo + int(np.searchsorted(first[lo:hi], at))
                            near = slice(max(w - REACH, lo), w)
                            found, edges, closes = words[near][::-1].tolist(), first[near][::-1].tolist(), near.start == lo
                            nexts = [at, *edges]
                            rest = (begin, edges[-1] if edges else at)
                        if closes:
                            found.append(int(hasher.between(running, np.array(rest[:1]), np.array(rest[1:])).view(np.int64)[0]))
                            edges.append(rest[place["after"]])
                            nexts.append(edges[-1])
                        rows.append((batch.column("doc_id")[i].as_py(), place["after"], place["at"], found, [e - begin for e in (at, *edges)], [e - begin for e in nexts]))
                    begin += size + 1
                columns = zip(*rows) if rows else [[]] * 6
                kinds = [pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "after", "at", "words", "edges", "nexts"])

    places = places.groupBy("doc_id").agg(F.collect_list(F.struct("after", "at")).alias("places"))
    return docs.join(places, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(run, END_SCHEMA)


def joined(stretches: DataFrame, reach: str) -> DataFrame:
    """Adds ``run``, the same number for stretches of a document of which each starts up to the ``reach`` of those before it."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end", "keep")
    before = F.max(reach).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return stretches.withColumn("opens", F.coalesce((F.col("start") > before).cast("int"), F.lit(1))).withColumn("run", F.sum("opens").over(in_order)).drop("opens")


def whole_passages(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Extend matched paragraphs word by word, as far as the text that keeps them reads the same.

    ``matches`` has rows (doc_id, start, end, keep), where ``keep`` is the place of the kept paragraph. Two texts
    that share more than 30 words beyond a chosen paragraph share a further chosen one there,
    so the nearest 31 words on either side are all that has to be compared.
    """
    runs = joined(matches, "end").groupBy("doc_id", "run", F.col("keep.doc_id").alias("keep_doc_id")).agg(
        F.min(F.struct(F.col("start").alias("at"), F.col("keep.start").alias("keep_at"))).alias("first"),
        F.max(F.struct(F.col("end").alias("at"), F.col("keep.end").alias("keep_at"))).alias("last"),
    )
    ends = F.explode(F.array(F.struct(F.lit(False).alias("after"), "first.*"), F.struct(F.lit(True).alias("after"), "last.*"))).alias("place")
    ends = saved(runs.select("doc_id", "run", "keep_doc_id", ends).select("doc_id", "run", "keep_doc_id", "place.*"), "passage-ends")
    places = ends.select("doc_id", "after", "at").union(ends.select("keep_doc_id", "after", "keep_at")).distinct()
    near = saved(surroundings(docs, places), "surroundings")
    kept = near.select(F.col("doc_id").alias("keep_doc_id"), "after", F.col("at").alias("keep_at"), F.col("words").alias("keep_words"))
    same = F.expr("array_position(zip_with(words, keep_words, (a, b) -> a <=> b), false)")
    grown = ends.join(near, ["doc_id", "after", "at"]).join(kept, ["keep_doc_id", "after", "keep_at"])
    grown = grown.withColumn("n", F.when(same > 0, same - 1).otherwise(F.size("words")).cast("int"))
    grown = grown.select("doc_id", "run", "keep_doc_id", "after", F.expr("edges[n]").alias("edge"), F.expr("nexts[n]").alias("next"))
    stretches = grown.groupBy("doc_id", "run").agg(
        F.min(F.when(~F.col("after"), F.col("edge"))).alias("start"), F.max(F.when(F.col("after"), F.col("edge"))).alias("end"),
        F.max(F.when(F.col("after"), F.col("next"))).alias("next"), F.min("keep_doc_id").alias("keep"),
    )
    return joined(stretches.drop("run"), "next").groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("keep").alias("keep_doc_id")).drop("run")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that also stand in another document, which keeps them: doc_id, start, end, keep_doc_id.

    Paragraphs that collide in a band are compared by edit distance, and those of a
    similarity of 0.8 or more form groups. The smallest doc_id of a group keeps its
    passage; every other document gets a row for each stretch to remove, as
    characters from ``start`` up to ``end``. Passages of 50 words or more are always
    found, and reach as far as both texts read the same; repeats inside of one document are left alone. Null
    texts are empty; rows without doc_id are left out; rows repeated with a doc_id are one document.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    chosen = saved(paragraph_rows(docs), "paragraphs")
    crowded = chosen.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("key")
    units = saved(chosen.join(crowded, "key", "left_semi"), "shared-paragraphs")
    discard(chosen)
    contents = saved(units.groupBy("key", "content").agg(F.min(F.struct("doc_id", "start", "end")).alias("first")), "contents")
    several = contents.groupBy("key").count().where("count > 1").select("key")
    variants = saved(contents.join(several, "key", "left_semi"), "variants")
    keepers = contents.select("content", F.col("first").alias("keep"))
    if not variants.isEmpty():
        places = variants.groupBy("first.doc_id").agg(F.collect_set(F.struct("content", "first.start", "first.end")).alias("places"))
        texts = docs.join(places, "doc_id").dropDuplicates(["doc_id"]).select("text", F.explode("places").alias("p"))
        texts = saved(texts.select(F.col("p.content").alias("node"), F.expr("substring(text, p.start + 1, p.end - p.start)").alias("words")), "paragraph-texts")

        def verify(pairs: DataFrame) -> DataFrame:
            sides = pairs.join(texts.toDF("u", "a"), "u").join(texts.toDF("v", "b"), "v")
            return sides.where(F.levenshtein("a", "b") <= (1 - SIMILAR) * F.greatest(F.length("a"), F.length("b"))).select("u", "v")

        _, groups = link_buckets(variants.select(F.col("key").alias("bucket"), F.col("content").alias("node")), verify)
        discard(texts)
        named = keepers.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
        least = named.groupBy("component").agg(F.min("keep").alias("keep"))
        keepers = named.select("content", "component").join(least, "component").select("content", "keep")
    passages = whole_passages(docs, units.join(keepers, "content").where("doc_id <> keep.doc_id").select("doc_id", "start", "end", "keep").distinct())
    for table in (units, contents, variants):
        discard(table)
    return passages


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without the passages that another one keeps; those of which only white space is left go."""
    cuts = repeated_passages(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    rest = "zip_with(concat(array(0), cuts.end), concat(cuts.start, array(length(row.text))), (a, b) -> substring(row.text, a + 1, b - a))"
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(F.expr(rest), "")).alias("text")
    rows = docs.select(F.struct("*").alias("row")).join(cuts, F.col("row.doc_id") == cuts["doc_id"], "left").where(F.col("cuts").isNull() | F.array_join(F.expr(rest), "").rlike(r"\S"))
    return rows.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several of all ``documents`` share."""
    return repeated_passages(read(spark, data_dir, "documents"))
