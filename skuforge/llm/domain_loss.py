"""Closeness of texts to a target corpus by the difference of two language models' losses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skuforge.llm.storage import read, slices, texts_of
from skuforge.llm.words import mix

ORDER = 5
BLOCK = 8_000_000  # characters that one task handles at a time
SIGN_BITS = 21


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character with the four before it, and each text's first place (with a final total).

    The upper bits are a hash of the four characters, the lower ones the character
    itself. Line feeds stand before each text.
    """
    lowered = [t.lower() for t in texts]
    lead = "\n" * (ORDER - 1)
    chars = np.frombuffer((lead + lead.join(lowered)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = max(len(chars) - ORDER + 1, 0)
    context = np.zeros(n, np.uint64)
    for k in range(ORDER - 1):
        context = context * np.uint64(0x9E3779B97F4A7C15) + chars[k : k + n] + np.uint64(1)
    numbers = mix(context) >> np.uint64(SIGN_BITS) << np.uint64(SIGN_BITS) | chars[ORDER - 1 :]
    lengths = np.array([len(t) for t in lowered], np.int64)
    # The leading line feeds of all texts but the first are no tokens.
    text = np.repeat(np.arange(len(texts)), lengths)
    return numbers[np.arange(lengths.sum()) + text * (ORDER - 1)], np.concatenate([[0], np.cumsum(lengths)])


def tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of several (sorted numbers, counts)."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    numbers, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(numbers, kind="stable")
    numbers, counts = numbers[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))[: len(numbers)]
    return numbers[first], np.add.reduceat(counts, first) if len(first) else counts


def count_block(key: tuple, docs: pa.Table, target: pa.Table) -> pa.Table:
    """How often each gram occurs in the texts of a block, and in those of them that belong to the target."""
    texts, wanted = texts_of(docs), set(target.column("target_id").to_pylist())
    inside = [i in wanted for i in docs.column("doc_id").to_pylist()]
    sums = []
    for side in (True, False):
        own = [t for t, k in zip(texts, inside) if k == side]
        sums.append(tally([np.unique(grams(own[a:b])[0], return_counts=True) for a, b in slices(own)]))
    (t, n), (o, m) = sums
    both, counts = tally([(t, n), (o, m)])
    in_target = np.zeros(len(both), np.int64)
    in_target[np.searchsorted(both, t)] = n
    return pa.table({"block": np.full(len(both), key[0].as_py()), "gram": both.view(np.int64), "n": counts, "n_target": in_target})


def score_block(key: tuple, docs: pa.Table, losses: pa.Table) -> pa.Table:
    """Mean losses of each text of a block, from the losses of all grams in it."""
    texts = texts_of(docs)
    numbers = losses.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(numbers)
    numbers = numbers[order]
    sides = [losses.column(c).to_numpy()[order] for c in ("target_loss", "corpus_loss")]
    counts, sums = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
    for a, b in slices(texts):
        found, starts = grams(texts[a:b])
        at, counts[a:b] = np.searchsorted(numbers, found), np.diff(starts)
        for total, loss in zip(sums, sides):
            running = np.concatenate([[0.0], np.cumsum(loss[at], dtype=np.float64)])
            total[a:b] = running[starts[1:]] - running[starts[:-1]]
    target, corpus = sums / np.maximum(counts, 1)
    return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": counts, "target_loss": target, "corpus_loss": corpus, "loss_difference": target - corpus})


def loss_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Mean loss per character of every text under a model of the target documents and one of all documents.

    ``target`` names the target documents by doc_id. Columns: doc_id, n_tokens,
    target_loss, corpus_loss (nats per character) and loss_difference, the first loss
    less the second: the lower, the more a text is like the target.

    Both models are 5-gram models over the same characters: a context's counts are
    smoothed over all signs that ever follow it in the corpus. They are matched in
    size too, as the corpus counts are scaled to the length of the target's texts. Every text counts,
    in blocks of texts: a block sends each different 5-gram once, with its counts, and
    gets its losses back, so no task holds more than the 5-grams of its own block.

    A null or empty text has no tokens and zero losses. Without any target document
    the target model is uniform. Repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    wanted = target.select(F.col("doc_id").cast("bigint").alias("target_id")).where("target_id is not null").distinct()
    lengths = docs.select("doc_id", F.length("text").alias("length")).join(wanted, F.col("doc_id") == F.col("target_id"), "left")
    total, inside = lengths.agg(F.sum("length"), F.sum(F.when(F.col("target_id").isNotNull(), F.col("length")))).first()
    blocks, share = (total or 0) // BLOCK + 1, (inside or 0) / (total or 1)
    numbered = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks))
    texts = docs.withColumn("block", numbered(F.coalesce("doc_id", F.xxhash64("text"))))
    wanted = wanted.withColumn("block", numbered(F.col("target_id")))
    counted = texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(count_block, "block bigint, gram bigint, n bigint, n_target bigint")
    # One shuffle brings all counts of a context together, sorted by gram.
    counted = counted.withColumn("context", F.shiftrightunsigned("gram", SIGN_BITS))
    context, gram = Window.partitionBy("context"), Window.partitionBy("context", "gram")
    new_sign = (F.row_number().over(gram.orderBy("gram")) == 1).cast("int")
    summed = counted.select("block", "gram", "context", "n", "n_target", F.sum("n").over(gram).alias("all"), F.sum("n_target").over(gram).alias("all_target"), new_sign.alias("new"))
    over_context = lambda column: F.sum(column).over(context)
    loss = lambda column, own, scale: (-F.log((F.col(own) * scale + 1) / (over_context(column) * scale + over_context("new")))).cast("float")
    answers = summed.select("block", "gram", loss("n_target", "all_target", 1.0).alias("target_loss"), loss("n", "all", share).alias("corpus_loss"))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, "doc_id bigint, n_tokens bigint, target_loss double, corpus_loss double, loss_difference double"
    )


def document_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` against those that ``labels`` marks as of good quality."""
    return loss_differences(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where("quality = 1"))
