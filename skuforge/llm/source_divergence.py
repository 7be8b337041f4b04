"""How far the words of each source differ from those of its language and of the other sources.

Compares sources of training text by their word use: which pairs are furthest apart,
and which words a source overuses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.storage import read, saved
from skuforge.llm.word_sort import count_words, text_slices

MIN_DOCUMENTS = 10  # documents of a language that hold a word before it is compared
TOP_TERMS = 10  # overused words listed for each source
SCALE = 1_000_000_000
PARTS = 64  # ranges that the words of one language are dealt into
MAX_CELLS = 1 << 24  # counts of words by source that are compared at once

COUNTS = "lang string, source string, term string, occurrences bigint, documents bigint"
VALUES = "lang string, source string, part string, item string, value bigint"


def _group_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """A number for the (lang, source) of each row, and the lang and source of each number."""
    named = [pc.fill_null(batch.column(c), "").dictionary_encode() for c in ("lang", "source")]
    lang, source = (np.asarray(c.indices).astype(np.int64) for c in named)
    pairs, codes = np.unique(lang * len(named[1].dictionary) + source, return_inverse=True)
    return codes, named[0].dictionary.take(pa.array(pairs // len(named[1].dictionary))), named[1].dictionary.take(pa.array(pairs % len(named[1].dictionary)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "occurrences", "documents"]
    for batch in batches:
        if not batch.num_rows:
            continue
        codes, langs, sources = _group_codes(batch)
        none = pa.array(np.zeros(len(langs), dtype=np.int64))
        # A row without a term tells that the group occurs, whatever its texts hold.
        yield pa.RecordBatch.from_arrays([langs, sources, pa.nulls(len(langs), pa.string()), none, none], names=names)
        for first, data, text_ends in text_slices(batch.column("text")):
            terms, groups, occurrences, documents = count_words(data, text_ends, codes[first:first + len(text_ends)])
            groups = pa.array(groups)
            yield pa.RecordBatch.from_arrays([langs.take(groups), sources.take(groups), pa.array(terms, pa.string()), pa.array(occurrences), pa.array(documents)], names=names)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term per (lang, source), and one row without a term for each such group.

    Null text, lang and source count as ''. A term is a longest run of A-Z, a-z and
    characters outside ASCII, with A-Z in lower case.
    """
    texts = docs.select(*[F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")])
    counted = texts.mapInArrow(_count_batches, COUNTS)
    return counted.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _share(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * counts / total), in three steps so that counts up to 9e15 stay exact."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(lang: str, groups: list[dict], kept: int, total: int, rows: list[tuple[str, list[dict]]]) -> Iterator[tuple]:
    """Values of some terms of a language: summed per pair of sources, and the most overused terms per source."""
    at = {g["source"]: i for i, g in enumerate(groups)}
    names = list(at)
    rows.sort(key=lambda r: r[0].encode())
    counts = np.zeros((len(names), len(rows)), dtype=np.int64)
    for j, (_, used) in enumerate(rows):
        for u in used:
            counts[at[u["source"]], j] = u["occurrences"]
    smoothed = max(2 * kept, 1)
    shares = _share(counts + 2, np.array([[g["total"] + smoothed] for g in groups], dtype=np.int64))
    usual = _share(counts.sum(axis=0) + 2, np.int64(total + smoothed))
    for i, name in enumerate(names):
        if i + 1 < len(names):
            for other, value in zip(names[i + 1:], _distance(shares[i], shares[i + 1:]).sum(axis=1).tolist()):
                yield lang, name, "pair", other, value
                yield lang, other, "pair", name, value
        over = np.flatnonzero((counts[i] > 0) & (shares[i] > usual))
        value = _distance(shares[i][over], usual[over])
        for k in np.argsort(-value, kind="stable")[:TOP_TERMS].tolist():
            yield lang, name, "term", rows[over[k]][0], int(value[k])


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs: dict[str, tuple] = {}
        for lang, term, used, group_list in zip(*(batch.column(c) for c in ("lang", "term", "sources", "groups"))):
            lang = lang.as_py()
            if lang not in langs:
                langs[lang] = (group_list["sources"].as_py(), group_list["kept"].as_py(), group_list["total"].as_py(), [])
            if term.is_valid:
                langs[lang][3].append((term.as_py(), used.as_py()))
        found = []
        for lang, (groups, kept, total, rows) in langs.items():
            block = max(1, MAX_CELLS // len(groups))
            for at in range(0, max(len(rows), 1), block):
                found += _compare(lang, groups, kept, total, rows[at:at + block])
        columns = list(zip(*found)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(columns)], names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the words that each source overuses.

    Columns: lang, source, part, item, value, rank. Part ``pair`` has a row for every
    other source of the language, with the distance of the two word distributions
    (0 without compared words). Part ``term`` has the TOP_TERMS words that stand out
    most among those the source uses more than its language does. Compared are words in at
    least MIN_DOCUMENTS documents of the language. Shares are smoothed and counted
    in parts of SCALE, with whole numbers only; equal values rank by item in UTF-8.

    Null text, lang and source count as ''. Repeated rows count as documents of their
    own. A group whose texts hold no word takes part with all counts 0. Other
    columns are ignored; an empty table gives no rows.
    """
    counts = saved(term_counts(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("sources"))
    kept = saved(terms.where(F.col("documents") >= MIN_DOCUMENTS).drop("documents"), "compared-terms")
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.occurrences").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
    per_lang = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
    ).join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left")
    # Each part of a language's words meets its own copy of the group totals, so no language is one task.
    listed = per_lang.select("lang", F.struct("sources", F.coalesce("kept", F.lit(0)).alias("kept"), "total").alias("groups"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("deal"))
    dealt = kept.withColumn("deal", F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int"))
    compared = listed.join(dealt, ["lang", "deal"], "left").select("lang", "term", "sources", "groups").mapInArrow(_compare_batches, VALUES)
    values = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use of the sources of all ``documents``."""
    return source_divergence(read(spark, data_dir, "documents"))
