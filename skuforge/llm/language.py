"""Language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm.storage import held_out, read, sampled, slices, texts_of

BUCKETS = 1 << 16
LONGEST = 3
UNKNOWN = "und"


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all 1- to 3-grams of characters, a row per length; each text's first place; whether each text has a letter.

    Texts are taken in lower case. Every sign that is no letter counts as one and
    the same, so that digits, marks and markup tell nothing.
    """
    joined = "\n".join(texts).lower() + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    signs = np.unique(chars[chars < 0x110000]) if len(chars) < 1000 else np.flatnonzero(np.bincount(chars))
    letter = np.zeros(int(signs[-1]) + 1, bool)
    letter[signs] = [chr(c).isalpha() for c in signs.tolist()]
    is_letter = letter[chars]
    chars = np.where(is_letter, chars, 0).astype(np.uint32)
    rows = np.zeros((LONGEST, len(chars)), np.uint16)
    value = np.zeros(len(chars), np.uint32)
    for n in range(LONGEST):
        value[n:] = value[n:] * np.uint32(0x01000193) + chars[: len(chars) - n] + np.uint32(1)
        rows[n] = (value * np.uint32(0x9E3779B1)) >> np.uint32(16)
    begins = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t.lower()) + 1 for t in texts], out=begins[1:])
    return rows, begins, np.logical_or.reduceat(is_letter, begins[:-1])


def fit(labelled: DataFrame, max_texts: int = 20_000, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (bucket, language) from rows (doc_id, text, lang).

    Learns from at most about ``max_texts`` rows; every language has the same prior.
    Null languages and texts are left out.
    """
    drawn = sampled(labelled.where("lang is not null and text is not null"), max_texts).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = texts_of(batch), batch.column("lang").to_pylist()
            for a, b in slices(texts):
                rows, begins, _ = ngram_buckets(texts[a:b])
                for i in range(a, b):
                    own = rows[:, begins[i - a] : begins[i - a + 1]]
                    sums[langs[i]] = sums.get(langs[i], 0) + np.bincount(own.ravel(), minlength=BUCKETS)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [total.astype(np.int64).tobytes()]})

    totals: dict[str, np.ndarray] = {}
    for row in drawn.mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    langs = sorted(totals)
    counts = np.array([totals[k] for k in langs], np.float64).reshape(len(langs), BUCKETS) + smoothing
    return langs, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], only_familiar: bool = False) -> DataFrame:
    """The input's columns but ``text``, then lang_pred and score, from each whole text.

    score is the posterior probability of the language, in which a text counts as one
    of at most 50 characters, so that long texts are not all certain. A text that is null
    or has no letter is ``und`` with score 0, as is any text if the model knows no language.
    Equally likely languages go by name. With ``only_familiar``, a text is also ``und`` if its best
    language explains its n-grams worse than chance does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = shared.value
        for batch in batches:
            texts, names, scores = texts_of(batch), [], []
            for a, b in slices(texts) if langs else ():
                rows, begins, known = ngram_buckets(texts[a:b])
                sums = reduce(np.add, (np.add.reduceat(matrix[row], begins[:-1], axis=0, dtype=np.float64) for row in rows))
                if only_familiar:
                    known &= sums.max(1) > -np.log(BUCKETS) * len(rows) * np.diff(begins)
                sums *= np.minimum(1, 50 / np.diff(begins))[:, None]
                odds = np.exp(sums - sums.max(1, keepdims=True))
                names += [langs[i] if k else UNKNOWN for i, k in zip(sums.argmax(1).tolist(), known.tolist())]
                scores += np.where(known, 1 / odds.sum(1), 0).tolist()
            if not langs:
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept, "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``: doc_id, held_out, lang_pred, score. Held-out documents are never learned from."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out())
    return identify(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out")))


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that ``lang`` names, with all their columns.

    Texts without a letter go. If no language is known, every other text stays.
    """
    model = fit(docs.where(~held_out()))
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return identify(rows, model, only_familiar=True).where(F.col("lang_pred") != UNKNOWN).select("row.*")
