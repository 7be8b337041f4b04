"""Components of a graph: the same as a plain search finds, in few tasks and with few tables left behind."""

import random
import uuid
from pathlib import Path

import pytest

from skuforge.llm import components as module
from skuforge.llm.components import components
from skuforge.session import checkpoint_root


def searched(edges):
    near = {}
    for u, v in edges:
        if u is not None and v is not None and u != v:
            near.setdefault(u, set()).add(v)
            near.setdefault(v, set()).add(u)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in found:
                found[node] = start
                todo += near[node]
    return found


def graphs():
    draw = random.Random(4)
    names = draw.sample(range(-9000, 9000), 3000)
    yield "chain", list(zip(names, names[1:]))
    yield "ordered chain", [(n, n + 1) for n in range(2000)]
    yield "star around its largest node", [(5000, n) for n in range(1500)]
    yield "sparse", [(draw.randrange(3000), draw.randrange(3000)) for _ in range(1600)]
    yield "loops, nulls and repeats", [(1, 1), (2, None), (None, 3), (5, 4), (4, 5), (5, 4), (7, 5)]
    yield "none", []


@pytest.mark.parametrize("nodes", [module.FOREST_NODES, 1])
@pytest.mark.parametrize("name,edges", list(graphs()))
def test_components_are_those_of_a_plain_search(spark, monkeypatch, name, edges, nodes):
    monkeypatch.setattr(module, "FOREST_NODES", nodes)
    rows = components(spark.createDataFrame(edges, "u long, v long").repartition(5)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == searched(edges)


def test_rounds_take_few_tasks_and_leave_one_table(spark):
    edges = dict(graphs())["chain"]
    table = spark.createDataFrame(edges, "u long, v long").repartition(5)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before, group, context = set(folder.glob("edges-*")), uuid.uuid4().hex, spark.sparkContext
    context.setJobGroup(group, "components")
    try:
        components(table)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert len(set(folder.glob("edges-*")) - before) == 1
    assert 0 < tasks <= 100
