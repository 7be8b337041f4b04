"""Toxicity of texts by a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm.storage import held_out, read, sampled, slices, texts_of
from skuforge.llm.words import WordHasher, owner

BUCKETS = 1 << 18
PREFIX = 5
THRESHOLD = 0.3


def term_buckets(hasher: WordHasher, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of the first five signs of longer ones, and the text that each belongs to."""
    running, first, end, starts = hasher.spans(texts)
    texts_at = owner(starts)
    long = end - first > PREFIX
    stems = hasher.between(running, first[long], first[long] + PREFIX) ^ np.uint64(1)
    hashes = np.concatenate([hasher.between(running, first, end), stems])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([texts_at, texts_at[long]])


class FactorizationMachine:
    """Logistic model with a weight for every term and, by their factors, for every pair of terms in a text."""

    def __init__(self, terms: np.ndarray, factors: int, seed: int = 7) -> None:
        self.column = np.full(BUCKETS, -1, np.int32)
        self.column[terms] = np.arange(len(terms))
        self.bias = 0.0
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors))

    def logits(self, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of texts given as rows of 0 and 1, and the sums of their factors."""
        sums = present @ self.factors
        pairs = (sums**2 - present @ self.factors**2).sum(1) / 2
        return self.bias + present @ self.weights + pairs, sums

    def learn(self, present: np.ndarray, labels: np.ndarray, passes: int = 40, rate: float = 0.05, decay: float = 1e-4) -> None:
        """Fit by AdaGrad on batches of 1,000 texts."""
        draw, scale = np.random.default_rng(1), [1e-8, np.full(len(self.weights), 1e-8), np.full(self.factors.shape, 1e-8)]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(passes):
            for rows in np.array_split(draw.permutation(len(labels)), -(-len(labels) // 1000)):
                x = present[rows].astype(np.float64)
                logits, sums = self.logits(x)
                miss = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
                slope = x.T @ miss
                steps = [miss.sum(), slope + decay * self.weights, x.T @ (miss[:, None] * sums) - self.factors * slope[:, None] + decay * self.factors]
                scale = [s + g**2 for s, g in zip(scale, steps)]
                self.bias -= rate * steps[0] / np.sqrt(scale[0])
                self.weights -= rate * steps[1] / np.sqrt(scale[1])
                self.factors -= rate * steps[2] / np.sqrt(scale[2])

    def score(self, buckets: np.ndarray, texts_at: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` texts from the buckets in them; a term counts once in each text."""
        columns = self.column[buckets]
        known = columns >= 0
        pairs = np.unique(texts_at[known] * np.int64(len(self.weights) or 1) + columns[known])
        text, column = np.divmod(pairs, len(self.weights) or 1)
        add = lambda values: np.bincount(text, values, n)
        logits = self.bias + add(self.weights[column])
        for v in self.factors.T:
            logits += (add(v[column]) ** 2 - add(v[column] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(labelled: DataFrame, max_texts: int = 20_000, max_terms: int = 2000, factors: int = 4) -> FactorizationMachine:
    """Learn from rows (doc_id, text, toxic), at most about ``max_texts`` of them.

    The model knows the ``max_terms`` terms whose frequency differs most surely
    between toxic and other texts. Null labels are left out; null texts are empty.
    """
    drawn = sampled(labelled.where("toxic is not null"), max_texts).selectExpr("text", "cast(toxic as int) toxic")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                buckets, at = term_buckets(hasher, texts[a:b])
                at, buckets = np.divmod(np.unique(at * BUCKETS + buckets), BUCKETS)
                bounds = np.searchsorted(at, np.arange(b - a + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(a, b - a), pa.ListArray.from_arrays(bounds, pa.array(buckets.astype(np.int32)))], ["toxic", "terms"])

    labels, found = [], []
    for row in drawn.mapInArrow(terms, "toxic int, terms array<int>").toLocalIterator():
        labels.append(row.toxic)
        found.append(np.array(row.terms, np.int32))
    y = np.array(labels, np.float64)
    if not 0 < y.sum() < len(y):
        model = FactorizationMachine(np.zeros(0, np.int64), factors)
        model.bias = 4.0 if y.sum() else -4.0
        return model
    count = lambda toxic: np.bincount(np.concatenate([f for f, k in zip(found, labels) if k == toxic]), minlength=BUCKETS)
    bad, good, n = count(1), count(0), len(y)
    spread = (bad + good) / n
    surprise = (bad / y.sum() - good / (n - y.sum())) / np.sqrt(np.maximum(spread * (1 - spread), 1e-12) * (1 / y.sum() + 1 / (n - y.sum())))
    surprise[bad + good < 5] = 0
    best = np.argsort(-np.abs(surprise), kind="stable")[:max_terms]
    model = FactorizationMachine(best[np.abs(surprise[best]) > 3.5], factors)
    present = np.zeros((n, len(model.weights)), np.uint8)
    for i, f in enumerate(found):
        columns = model.column[f]
        present[i, columns[columns >= 0]] = 1
    model.learn(present, y)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The input's columns but ``text``, then score (0 to 1) and predicted (1 from a score of 0.3), from whole texts.

    A text that is null, or empty, or has no known term gets the score of a text without terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("text", "score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts = texts_of(batch)
            parts = [shared.value.score(*term_buckets(hasher, texts[a:b]), b - a) for a, b in slices(texts)]
            scores = np.concatenate([np.zeros(0), *parts])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], [*kept, "score", "predicted"])

    return docs.select(*kept, "text").mapInArrow(run, docs.select(kept).schema.add("score", "double").add("predicted", "integer"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``: doc_id, held_out, score, predicted. Held-out documents are never learned from."""
    docs = read(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    return score_toxicity(docs, fit(docs.join(labels, "doc_id")))
