"""Blocks of crowded buckets: every pair of items that could still be joined meets in a tile."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from skuforge.llm import linking
from skuforge.llm.linking import BLOCK_ITEMS, tiles
from skuforge.llm.near_copies import SIMILAR, link_tile, similarity


def test_tiles_bring_all_components_together(spark):
    draw = random.Random(5)
    component = {(b, n): (0 if draw.random() < 0.6 else n) for b, size in ((1, 700), (2, 3), (3, 300)) for n in range(size)}
    component |= {(3, n): n for n in range(300)}
    rows = [(b, n, c, 100) for (b, n), c in component.items()]
    groups = defaultdict(list)
    for r in tiles(spark.createDataFrame(rows, "bucket long, node long, component long, bytes long")).collect():
        groups[r.bucket, r.tile].append((r.node, r.second))
    met = set()
    for (bucket, _), items in groups.items():
        assert len(items) < 4 * BLOCK_ITEMS
        met |= {(bucket, min(u, v), max(u, v)) for (u, a), (v, b) in combinations(items, 2) if a is None or a != b}
    for (b, u), (c, v) in combinations(component, 2):
        if b == c and component[b, u] != component[c, v]:
            assert (b, min(u, v), max(u, v)) in met


def test_tiles_of_several_blocks_bring_all_components_together(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 128)
    monkeypatch.setitem(globals(), "BLOCK_ITEMS", 128)
    test_tiles_bring_all_components_together(spark)


def test_a_crowded_bucket_takes_one_row_for_each_item(spark):
    items = [(size, n, 0 if n % 3 else n, 1000) for size in (100, 1000) for n in range(size)]
    rows = tiles(spark.createDataFrame(items, "bucket long, node long, component long, bytes long")).groupBy("bucket").count()
    assert {tuple(r) for r in rows.collect()} == {(100, 100), (1000, 1000)}


def test_tile_links_join_all_similar_texts():
    draw = np.random.default_rng(6)
    base = draw.choice(1 << 20, 120, replace=False).astype(np.uint32)
    texts = []
    for i in range(60):
        kept = np.where(draw.random(120) < 0.09, draw.choice(1 << 20, 120).astype(np.uint32) + np.uint32(1 << 20), base)
        found = np.unique(kept)
        texts.append((found, draw.uniform(1, 1.2, len(found)).astype(np.float32)))
    texts.append((np.zeros(0, np.uint32), np.zeros(0, np.float32)))
    second = [None] * len(texts)
    for sides in (second, [i % 2 == 0 for i in range(len(texts))]):
        links = link_tile(pa.table({
            "node": pa.array(range(len(texts)), pa.int64()), "component": pa.array(range(len(texts)), pa.int64()), "second": pa.array(sides, pa.bool_()),
            "shingles": [f.tobytes() for f, _ in texts], "weights": [w.tobytes() for _, w in texts],
        }))
        want = [(i, j) for i, j in combinations(range(len(texts)), 2) if (sides[i] is None or sides[i] != sides[j]) and similarity(texts[i], texts[j]) >= SIMILAR]
        assert 0 < len(want) < len(texts) ** 2 // 3

        def classes(pairs):
            root = list(range(len(texts)))
            for i, j in pairs:
                root = [root[i] if r == root[j] else r for r in root]
            return [root.index(r) for r in root]

        assert classes(want) == classes(zip(links["u"].to_pylist(), links["v"].to_pylist()))
        assert len(links) < len(texts)
