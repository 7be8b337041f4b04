"""Near copies among embedding vectors of equal labels, found through small-world graphs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuforge.llm.components import components
from skuforge.llm.small_world import SmallWorld
from skuforge.llm.storage import read, saved

SIMILAR = 0.98
SHARD = 8192  # vectors in a graph
TOGETHER = 4  # shards whose vectors query a graph in one task
AUDITED = 256  # vectors of a shard whose nearest neighbours are checked against a full comparison
CELLS = 4_000_000  # cosines computed at a time


def gather_leaders(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A vector of each crowd as its leader, and for every vector the leader that it is similar to."""
    leader = np.full(len(vectors), -1)
    leaders: list[int] = []
    for a in range(0, len(vectors), 1024):
        rows = np.arange(a, min(a + 1024, len(vectors)))
        around = vectors[rows] @ vectors[rows].T >= SIMILAR
        for i in range(len(rows)):
            if leader[rows[i]] < 0:
                leaders.append(rows[i])
                same = rows[around[i] & (leader[rows] < 0)]
                leader[same] = rows[i]
    return np.array(leaders, np.int64), leader


class Links:
    """Number of similar vectors and the component of each, kept without listing the pairs."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        self.counts = np.zeros(len(weights), np.int64)
        self.parent = np.arange(len(weights))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def compare(self, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray, both_ways: bool) -> None:
        """Link all similar pairs of a row and a column."""
        for part in np.array_split(rows, -(-len(rows) * len(columns) // CELLS)):
            close = (vectors[part] @ vectors[columns].T >= SIMILAR) & (part[:, None] != columns)
            self.counts[part] += close @ self.weights[columns]
            if both_ways:
                self.counts[columns] += self.weights[part] @ close
            while True:
                a, b = (np.array([self.root(i) for i in side.tolist()]) for side in (part, columns))
                apart = close & (a[:, None] != b)
                joined = np.flatnonzero(apart.any(1))
                if not len(joined):
                    break
                for i, j in zip(a[joined].tolist(), b[apart[joined].argmax(1)].tolist()):
                    i, j = self.root(i), self.root(j)
                    self.parent[max(i, j)] = min(i, j)


def link_group(key: tuple, rows: pa.Table) -> pa.Table:
    """Links of one shard's vectors among themselves and with those of later shards.

    Only a leader of each crowd of similar vectors goes into the graph. All vectors that
    a query can be similar to follow a leader within twice the angle, so the graph is
    asked for these, and the vectors behind them are compared in double precision.
    """
    first, own = key[1].as_py(), rows.column("shard").to_numpy()
    nodes, weights = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    order = np.lexsort((nodes, own))
    own, nodes, weights = own[order], nodes[order], weights[order]
    vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)[order]
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    inside = np.flatnonzero(own == first)
    leaders, leader = gather_leaders(vectors[inside])
    graph = SmallWorld(vectors[inside[leaders]])
    # Each group has its graph's own shard as queries exactly once: where that shard is among the queries.
    asks = np.flatnonzero((own > first) | (own // TOGETHER == key[2].as_py()))
    links = Links(weights)
    if len(asks):
        sample = asks[np.random.default_rng(3).permutation(len(asks))[:AUDITED]]
        noise = np.random.default_rng(4).normal(size=(len(sample), vectors.shape[1]))
        noise *= math.tan(math.acos(SIMILAR)) / np.linalg.norm(noise, axis=1, keepdims=True)
        width = graph.audited_width((vectors[sample] + noise) / np.linalg.norm(vectors[sample] + noise, axis=1, keepdims=True))
        reach = 2 * SIMILAR**2 - 1 - 1e-5
        found, sims = graph.search(vectors[asks], width)
        while width < graph.size and (full := (sims >= reach).all(1)).any():  # a beam full of leaders in reach may hide more
            width *= 2
            more, at = graph.search(vectors[asks[full]], width)
            wide = np.full((len(asks), more.shape[1]), graph.size), np.full((len(asks), more.shape[1]), -2, np.float32)
            wide[0][:, : found.shape[1]], wide[1][:, : sims.shape[1]] = found, sims
            wide[0][full], wide[1][full] = more, at
            found, sims = wide
        ask, column = np.nonzero(sims >= reach)
        target = found[ask, column]
        by_leader = np.argsort(target, kind="stable")
        ask, target = asks[ask[by_leader]], target[by_leader]
        followers = np.argsort(leader, kind="stable")
        bounds = np.searchsorted(leader[followers], np.stack([leaders, leaders + 1]))
        alone = bounds[1] - bounds[0] == 1
        # Most leaders have no followers: these are compared pair by pair at once.
        single = alone[target]
        u, v = ask[single], inside[leaders[target[single]]]
        close = (u != v) & (np.einsum("nd,nd->n", vectors[u], vectors[v]) >= SIMILAR)
        u, v = u[close], v[close]
        np.add.at(links.counts, u, weights[v])
        outer = own[u] != first
        np.add.at(links.counts, v[outer], weights[u[outer]])
        for i, j in zip(u.tolist(), v.tolist()):
            i, j = links.root(i), links.root(j)
            links.parent[max(i, j)] = min(i, j)
        ask, target = ask[~single], target[~single]
        cuts = np.flatnonzero(np.diff(target)) + 1
        for queries, at in zip(np.split(ask, cuts), target[np.concatenate([[0], cuts])] if len(ask) else ()):
            crowd = inside[followers[bounds[0][at] : bounds[1][at]]]
            for side, both in ((queries[own[queries] == first], False), (queries[own[queries] != first], True)):
                if len(side):
                    links.compare(vectors, side, crowd, both)
    linked = np.flatnonzero(links.counts)
    roots = np.array([links.root(i) for i in linked.tolist()], np.int64)
    return pa.table({"node": nodes[linked], "links": links.counts[linked], "root": nodes[roots]})


def near_vectors(vectors: DataFrame, shard: int = SHARD) -> DataFrame:
    """Links and components of vectors with a cosine of 0.98 or more: vec_id, n_links, component_id, kept.

    Only vectors of the same label and length are compared, never those whose label
    or vector is null, nor vectors that are zero or hold null or non-finite components.
    The vectors of a label are dealt to shards of about ``shard``; each gets a graph, which
    the vectors of its own and of all later shards query. Tasks return a count and a root
    for each vector, not pairs. Identical vectors are one node with a weight. Rows repeated
    with a vec_id count as vectors of their own, but give the same result; one without vec_id links with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)).where(~bad)
    kind = F.struct("label", F.size("vector").alias("length")).alias("kind")
    same = F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "label").alias("b")).alias("same")
    usable = saved(usable.select("vec_id", kind, same, F.col("vector").cast(vectors.schema["embedding"].dataType).alias("vector")), "vectors")
    nodes = usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector"))
    nodes = saved(nodes, "distinct-vectors")
    sizes = nodes.groupBy("kind").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards"))
    dealt = nodes.join(sizes, "kind").withColumn("shard", F.pmod(F.xxhash64("node", F.lit(3)), "shards").cast("int"))
    # A shard's vectors go to the groups of its own graph, one for every few later shards, and to those of all earlier graphs.
    tasks = F.expr(
        f"""concat(
            transform(sequence(shard div {TOGETHER}, (shards - 1) div {TOGETHER}), c -> struct(shard as graph, c as part)),
            transform(filter(sequence(0, shard), g -> g < shard), g -> struct(g as graph, shard div {TOGETHER} as part)))"""
    )
    spread = dealt.select("kind", "shard", "node", "copies", "vector", F.explode(tasks).alias("task"))
    spread = spread.select("kind", "task.graph", "task.part", "shard", "node", "copies", "vector")
    found = saved(spread.groupBy("kind", "graph", "part").applyInArrow(link_group, "node bigint, links bigint, root bigint"), "vector-links")
    groups = components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    counts = nodes.select("same", "node", "copies").join(counts, "node", "left")
    named = usable.select("vec_id", "same").join(counts, "same").groupBy("vec_id").agg(
        F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "node")).alias("component_id")
    )
    out = rows.select("vec_id").join(named, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``embeddings``."""
    return near_vectors(read(spark, data_dir, "embeddings"))
