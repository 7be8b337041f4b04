"""Near copies of texts by consistent weighted sampling of their TF-IDF shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm.linking import link_buckets, tiles
from skuforge.llm.storage import discard, read, saved, slices, texts_of
from skuforge.llm.words import WordHasher, mix, owner, shingles

SIMILAR = 0.8
BANDS, ROWS = 14, 3
CELLS, CELL_BLOCK = 1 << 20, 1 << 12
IDF_WEIGHT = 0.25


def distinct_shingles(hasher: WordHasher, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different five-word shingles of every text in order, how often each occurs, and each text's first one."""
    found, first = shingles(*hasher.words(texts))
    at = owner(first)
    order = np.lexsort((found, at))
    found, at = found[order], at[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (at[1:] != at[:-1])
    begins = np.flatnonzero(new)
    return found[begins], np.diff(np.append(begins, len(found))), np.searchsorted(at[begins], np.arange(len(texts) + 1))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts the shingles of each hash cell occur, and the number of texts.

    All texts are counted, into 2^20 cells: tasks send their sums in blocks, which
    are added up by key, so neither the shuffle nor the result grows with the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, cells = WordHasher(), np.zeros(CELLS, np.int64)
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                found, _, _ = distinct_shingles(hasher, texts[a:b])
                cells += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=CELLS)
        if cells.any():
            blocks = cells.reshape(-1, CELL_BLOCK)
            yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "cells": [b.tolist() for b in blocks.astype(np.int32)]}, pa.schema([("block", pa.int64()), ("cells", pa.list_(pa.int32()))]))

    parts = docs.select("text").mapInArrow(count, "block bigint, cells array<int>")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("cells").flatten().to_numpy().reshape(-1, CELL_BLOCK)
            for block, cells in zip(batch.column("block").to_pylist(), values):
                sums[block] = sums.get(block, 0) + cells.astype(np.int64)
        for block, cells in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "cells": [cells.tobytes()]})

    total = np.zeros(CELLS // CELL_BLOCK, object)
    for row in parts.repartition(32, "block").mapInArrow(add, "block bigint, cells binary").toLocalIterator():
        total[row.block] = np.frombuffer(row.cells, np.int64)
    return np.concatenate([t if isinstance(t, np.ndarray) else np.zeros(CELL_BLOCK, np.int64) for t in total]), docs.count()


def idf_weights(frequencies: np.ndarray, texts: int) -> np.ndarray:
    """Weight of the shingles of each cell: from 1, where every text has one, to 1.25 for the rarest.

    The mean count of a cell is taken as chance and left out. The narrow range keeps
    the weighted similarity close to the share of shingles that two texts have in common.
    """
    own = np.clip(frequencies - frequencies.mean(), 1, max(texts, 2))
    return 1 + IDF_WEIGHT * np.log(max(texts, 2) / own) / np.log(max(texts, 2))


def weighted(hasher: WordHasher, idf: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of every text, their weights (damped count times IDF), and each text's first one."""
    found, counts, first = distinct_shingles(hasher, texts)
    return found, (1 + np.log(counts)) * idf[(found >> np.uint64(44)).astype(np.int64)], first


def sample_tables(seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws for the sampling, by 16 bits of a shingle's hash: ln c, r and beta, where c and r are Gamma(2, 1)."""
    draw = np.random.default_rng(seed)
    return np.log(draw.gamma(2, 1, 1 << 16)), draw.gamma(2, 1, 1 << 16), draw.random(1 << 16)


def band_keys(found: np.ndarray, weights: np.ndarray, first: np.ndarray, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Improved consistent weighted sampling: a row of band keys for every text that has shingles.

    Each sample takes the shingle whose draw, given its weight, is the least; two
    texts take the same one with the probability of their weighted Jaccard similarity.
    """
    log_c, r, beta = tables
    logs, counts = np.log(weights), np.diff(first)
    starts, keys = first[:-1], np.zeros((BANDS, len(counts)), np.uint64)
    for k in range(BANDS * ROWS):
        h = mix(found + np.uint64(k + 1) * np.uint64(0x9E3779B97F4A7C15))
        a, b, c = ((h >> np.uint64(s) & np.uint64(0xFFFF)).astype(np.int64) for s in (0, 16, 32))
        level = np.floor(logs / r[b] + beta[c])
        # The rest of the hash parts equal draws.
        value = log_c[a] - r[b] * (level - beta[c] + 1) + (h >> np.uint64(48)).astype(np.float64) * 1e-9
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
        chosen = least[np.searchsorted(least, starts)]
        keys[k // ROWS] = mix(keys[k // ROWS] * np.uint64(31) + (h[chosen] ^ level[chosen].astype(np.int64).astype(np.uint64)) + np.uint64(k))
    return keys.T


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts given as sorted shingles and their weights."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][at] == a[0]
    shared = np.minimum(a[1][both], b[1][at[both]]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def link_tile(rows: pa.Table) -> pa.Table:
    """Links that join the similar texts of two blocks, at most one for each text.

    Each text of the one block is compared with the whole other block at once, by way
    of the places where its shingles stand among the sorted shingles of that block.
    Within a single block, the texts of its largest component are not compared with each other.
    """
    found = [np.frombuffer(v.as_buffer(), np.uint32) for v in rows.column("shingles").combine_chunks()]
    weights = [np.frombuffer(v.as_buffer(), np.float32) for v in rows.column("weights").combine_chunks()]
    nodes, component = rows.column("node").to_numpy(), rows.column("component").to_numpy()
    second = rows.column("second").to_pylist()
    left = [i for i, side in enumerate(second) if not side]
    right = [i for i, side in enumerate(second) if side is not False]
    links: dict[str, list[int]] = {"u": [], "v": []}
    if left and right:
        sums = np.array([w.sum(dtype=np.float64) for w in weights])
        joined = np.unique(component, return_inverse=True)[1]
        if second[right[0]] is None:
            most = np.bincount(joined).argmax()
            right = [i for i in right if joined[i] != most]
        owners = np.repeat(np.arange(len(left)), [len(found[i]) for i in left])
        there, their = np.concatenate([found[i] for i in left]), np.concatenate([weights[i] for i in left])
        order = np.argsort(there, kind="stable")
        there, their, owners, left_ids = there[order], their[order], owners[order], np.array(left)
        for i in right:
            low, high = np.searchsorted(there, found[i]), np.searchsorted(there, found[i], "right")
            counts = high - low
            at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[at], np.minimum(their[at], np.repeat(weights[i], counts)), len(left))
            close = shared >= SIMILAR * (sums[left_ids] + sums[i] - shared)
            for j in left_ids[close & (joined[left_ids] != joined[i])].tolist():
                if joined[i] != joined[j]:
                    joined[joined == joined[j]] = joined[i]
                    links["u"].append(min(nodes[i], nodes[j]))
                    links["v"].append(max(nodes[i], nodes[j]))
    return pa.table(links, pa.schema([("u", pa.int64()), ("v", pa.int64())]))


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document with its class of near copies: doc_id, class_id, class_size, kept.

    Texts are linked when the weighted Jaccard similarity of their five-word shingles
    is 0.8 or more, and a class is all that links reach; identical texts are in one
    class whatever they hold. class_id is its smallest doc_id, and only that document
    is kept. Null counts as the empty text. Rows repeated with a doc_id count once;
    rows without doc_id are left out.
    """
    spark, docs = docs.sparkSession, docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    frequencies, texts = document_frequencies(docs)
    shared = spark.sparkContext.broadcast((idf_weights(frequencies, texts), sample_tables()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (idf, tables) = WordHasher(), shared.value
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                found, weights, first = weighted(hasher, idf, texts[a:b])
                full = np.flatnonzero(np.diff(first))
                keys: list = [None] * (b - a)
                for i, row in zip(full.tolist(), band_keys(found, weights, np.append(first[full], first[-1]), tables).view(np.int64).tolist() if len(full) else ()):
                    keys[i] = row
                digests = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts[a:b]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "keys"])

    sampled = saved(docs.mapInArrow(sample, "doc_id bigint, digest binary, keys array<bigint>"), "samples")
    # Identical texts have the same keys; the smallest doc_id stands for them all.
    nodes = saved(sampled.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")), "texts")
    members = nodes.select("node", F.posexplode("keys").alias("band", "key")).select("node", F.xxhash64("band", "key").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least <> most").select("bucket")
    # Texts that only share a common passage often meet in one band, but seldom in two.
    # At a similarity of 0.8, all but one of about 1,500 pairs of texts meet in two or more.
    met = members.join(crowded, "bucket", "left_semi").groupBy("node").agg(F.array_sort(F.collect_set("bucket")).alias("met"))
    twice = F.expr("inline(flatten(transform(met, (a, i) -> transform(slice(met, i + 2, size(met)), b -> struct(xxhash64(a, b) as bucket, a as band)))))")
    members = saved(met.select("node", twice), "members")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (idf, _) = WordHasher(), shared.value
        for batch in batches:
            texts = texts_of(batch)
            for a, b in slices(texts):
                found, weights, first = weighted(hasher, idf, texts[a:b])
                found, weights, bounds = (found >> np.uint64(32)).astype(np.uint32), weights.astype(np.float32), first.tolist()
                cut = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), cut(found), cut(weights)], ["node", "shingles", "weights"])

    wanted = docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    features = saved(wanted.mapInArrow(describe, "node bigint, shingles binary, weights binary"), "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [[np.frombuffer(v.as_buffer(), kind) for v in batch.column(c)] for c, kind in (("a", np.uint32), ("aw", np.float32), ("b", np.uint32), ("bw", np.float32))]
                close = [similarity((a, aw), (b, bw)) >= SIMILAR for a, aw, b, bw in zip(*columns)]
                yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(close, pa.bool_()))

        sides = pairs.join(features.toDF("u", "a", "aw"), "u").join(features.toDF("v", "b", "bw"), "v")
        return sides.select("u", "v", "a", "aw", "b", "bw").mapInArrow(compare, "u bigint, v bigint")

    def link_rest(rest: DataFrame) -> DataFrame:
        # Texts that meet twice meet in the first of the two bands too, and a text has far fewer bands than pairs of them.
        rest = rest.join(members, ["bucket", "node"]).select(F.col("band").alias("bucket"), "node", "component").distinct()
        sized = rest.join(features.select("node", (F.length("shingles") + F.length("weights")).alias("bytes")), "node")
        return tiles(sized).join(features, "node").groupBy("bucket", "tile").applyInArrow(link_tile, "u bigint, v bigint")

    _, groups = link_buckets(members, verify, link_rest)
    for table in (members, features):
        discard(table)
    classes = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    rows = sampled.select("doc_id", "digest").join(classes, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    sizes = rows.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return rows.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns they came with; rows without doc_id stay too."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all ``documents``."""
    return near_copies(read(spark, data_dir, "documents"))
