"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skuforge.llm.storage import discard, saved

FOREST_NODES = 1_000_000  # nodes that a task joins at a time


def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (u, v) that join the same nodes: every node u once, with the smallest node v it is joined with.

    Holds about a million nodes at a time; a node can occur again for those behind them.
    """
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while node in parent:
            up = parent[node]
            if up in parent:
                parent[node] = parent[up]
            node = up
        return node

    def stars() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(parent, pa.int64()), pa.array([root(u) for u in parent], pa.int64())], ["u", "v"])

    for batch in batches:
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            u, v = root(u), root(v)
            if u != v:
                parent[max(u, v)] = min(u, v)
        if len(parent) >= FOREST_NODES:
            yield stars()
            parent.clear()
    if parent:
        yield stars()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the edges (u, v); component is its smallest node.

    Each task joins the edges it reads. Small-star and large-star steps then join what
    the tasks found, until no edge changes, which takes a number of rounds logarithmic in
    the longest path. A node has one edge from each task at most when its neighbours are
    compared, so one with many neighbours is never a large group. Only the last round's edges stay stored.
    Edges with a null end and loops are ignored; no edges give no rows.
    """
    edges, stored = edges.select(F.col("u").cast("bigint"), F.col("v").cast("bigint")).where("u <> v"), None
    by_node = Window.partitionBy("u").orderBy("v")
    while True:
        near = edges.select("u", "v").mapInArrow(forests, "u bigint, v bigint")
        near = near.select("u", "v", F.min("v").over(by_node).alias("least"), F.lag("v").over(by_node).alias("before"))
        # Small star: a node points to its smallest neighbour, and so do its other neighbours.
        first = F.col("before").isNull()
        small = near.where(first | (F.col("v") > F.col("before"))).select(F.when(first, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v"), (~first).alias("moved"))
        # Large star: whatever points to a node now points to that node's smallest neighbour.
        above = near.where(first).select(F.col("u").alias("v"), F.col("least").alias("above"))
        large = small.join(above, "v", "left").select("u", F.coalesce("above", "v").alias("v"), (F.col("moved") | F.col("above").isNotNull()).alias("moved"))
        edges = saved(large, "edges")
        if stored is not None:
            discard(stored)
        stored = edges
        if edges.where("moved").isEmpty():
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
