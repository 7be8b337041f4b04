import json
from datetime import datetime, timedelta

import pytest

from skuforge.operators.frontier import frontier_state
from skuforge.plans import crawl
from skuforge.sources.ledger import Ledger
from skuforge.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 1)
HOST = "https://shop.lumenbox.example/api/products/"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A queue of ten URLs, eight of them captured; the third and sixth captures fail. All rows are made up."""
    folder = str(tmp_path_factory.mktemp("crawl"))
    frontier = [(i, 0, "shop", f"{HOST}{i}", "enqueued") for i in range(10)] + [(20, 1, "shop", f"{HOST}9", "leased"), (21, 1, "other", "x", "enqueued")]
    body = lambda i: json.dumps({"id": i, "sku": f"s{i}", "name": f"n{i}", "price": i})
    captures = [(i, "shop", "old", f"{HOST}{i}", T0 + timedelta(seconds=i), "p", 500 if i in (2, 5) else 200, body(i), None) for i in range(8)]
    captures += [(100 + i, "shop", "old", f"{HOST}{i}", T0 + timedelta(seconds=40 + i), "p", 200, body(i), None) for i in (7,)]
    stored = [("s7", "https://a.example/7", *[None] * 10, T0, T0, "0" * 64), ("s99", "https://a.example/99", *[None] * 10, T0, T0, "0" * 64)]
    runs = [("target", "shop", "", T0, 2, 0, 1, False, True, "1"), ("cap", "shop", "", T0, 0, 4, 3, False, True, "1"), ("all", " shop ", "", T0, None, None, None, False, True, "1")]
    for name, rows in {"frontier_log": [(s, b, n, u, e) for s, b, n, u, e in frontier], "api_responses": captures, "product_catalog": stored, "run_configs": runs}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_budgets_end_a_run(spark, tables, scratch):
    """The queue is last in, first out: 7, 6, 5 (fails), 4, 3, 2 (fails), 1, 0; 8 and 9 have no capture."""
    reasons = {}
    for run in ("target", "cap"):
        rows = crawl.run_crawl(spark, tables, Ledger(spark, f"{scratch}/{run}"), run).collect()
        reasons[run] = [(r.attempts, r.successes, r.stop_reason) for r in rows if r.label == "final"]
    assert reasons == {"target": [(2, 2, "target_successes_reached")], "cap": [(4, 3, "max_attempts_reached")]}
