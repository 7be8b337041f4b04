"""Links and components of near vectors against a full comparison."""

import numpy as np

from skuforge.llm.near_vectors import near_vectors
from skuforge.llm.small_world import SmallWorld

SCHEMA = "vec_id bigint, embedding array<float>, label int, n_links string"


def crowd(draw, centre, count, spread):
    return centre + draw.normal(size=(count, len(centre))) * spread


def test_equals_full_comparison(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(300, 16))
    points = np.vstack([centres, crowd(draw, centres[0], 150, 0.12), crowd(draw, centres[1], 40, 0.05), centres[:20] * 3, centres[:5]])
    points = points.astype(np.float32)
    labels = np.arange(len(points)) % 7 // 6
    rows = [(i, p.tolist(), int(k), "x") for i, (p, k) in enumerate(zip(points, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, points[0].tolist(), None, "x"), (2001, points[0].tolist(), None, "x"), (2002, [1.0], 0, "x")]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA), shard=100).collect()}
    assert len(got) == len(rows)
    unit = points.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    least = np.arange(len(points))
    while (lower := np.where(close, least, len(points)).min(1)).tolist() != least.tolist():
        least = lower
    for i in range(len(points)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (close[i].sum() - 1, least[i], least[i] == i)
    for i in [*range(1000, 1006), 2000, 2001, 2002]:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_graph_finds_nearest_neighbours():
    draw = np.random.default_rng(1)
    points = draw.normal(size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries = points[:200] + draw.normal(size=(200, 24)) * 0.02
    graph = SmallWorld(points)
    nodes, sims = graph.search(queries, graph.audited_width(queries))
    assert (nodes[np.arange(200), sims.argmax(1)] == np.arange(200)).mean() >= 0.95
