"""Catalog upkeep against plain loops over small rows made up for the tests."""

import datetime as dt
import json
import math
import random

from skuforge.operators.histories import LASTING, lost_fields, price_index
from skuforge.operators.identity import link_skus
from skuforge.plans import ingest, upkeep
from skuforge.sources.tables import API_RESPONSES, CATALOG_FIELDS, PRODUCT_CATALOG

FIELDS = [c for c in CATALOG_FIELDS if c != "raw_payload"]
START = dt.datetime(2026, 3, 1)


def made_versions(spark, rng, prices, fields=lambda rng: None):
    rows = []
    for sku in range(40):
        for seq in [None] * rng.randrange(2) + sorted(rng.sample(range(100), rng.randrange(1, 7))):
            row = dict.fromkeys(FIELDS) | {f: fields(rng) for f in LASTING if f != "price_amount"}
            row |= {"sku": f"s{sku}", "price_amount": rng.choice(prices), "currency": rng.choice(["EUR", "EUR", "EUR", None])}
            row["product_url"] = rng.choice(["https://a.example/1"] * 5 + ["HTTPS://B.example/2", "none"])
            at = START + dt.timedelta(hours=rng.randrange(-72, 240))
            rows.append((row, seq, at))
    schema = ", ".join(f"{f} {'double' if f == 'price_amount' else 'string'}" for f in FIELDS) + ", valid_from timestamp_ntz, place struct<captured: boolean, seq: bigint>"
    return rows, spark.createDataFrame([(*[r[f] for f in FIELDS], at, (seq is not None, seq)) for r, seq, at in rows], schema)


def test_lost_fields_equal_a_walk_over_each_history(spark):
    rows, versions = made_versions(spark, random.Random(3), [1.5, 2.0, None, None], lambda rng: rng.choice(["", "x", "y", None, None]))
    want = set()
    for sku in {r["sku"] for r, _, _ in rows}:
        history = [(r, seq, at) for r, seq, at in rows if r["sku"] == sku]
        for f in LASTING:
            had = [i for i, (r, _, _) in enumerate(history) if r[f] is not None]
            if had and had[-1] < len(history) - 1:
                value, (_, seq, at) = history[had[-1]][0][f], history[had[-1] + 1]
                want.add((sku, f, {1.5: "1.5", 2.0: "2"}.get(value, value), seq, at))
    assert {tuple(r) for r in lost_fields(versions).collect()} == want and len(want) > 50
    assert lost_fields(versions.limit(0)).collect() == []


def test_price_index_equals_a_comparison_of_all_days(spark):
    rows, versions = made_versions(spark, random.Random(5), [1.0, 2.0, 2.5, 8.0, 0.0, -1.0, None, math.nan, math.inf])
    days = [START.date() + dt.timedelta(days=i) for i in range(9)]
    captures = spark.createDataFrame([(START,), (START + dt.timedelta(days=8, hours=5),)], "fetched_at timestamp")
    held = {}
    for i, (r, _, at) in enumerate(rows):
        host = {"h": "a.example", "H": "b.example", "n": None}[r["product_url"][0]]
        if host and r["price_amount"] is not None and 0 < r["price_amount"] < math.inf:
            held.setdefault(r["sku"], []).append((at, i, host, r["currency"], r["price_amount"]))
    want = {}
    for host in ("a.example", "b.example"):
        index = 100.0
        for day in days:
            on = lambda sku, d: max((v for v in held[sku] if v[0].date() <= d), default=None)
            pairs = [(on(sku, day - dt.timedelta(days=1)), on(sku, day)) for sku in held] if day > days[0] else []
            ratios = [b[4] / a[4] for a, b in pairs if a and b and a[2:4] == b[2:4] and b[2] == host]
            index *= math.prod(ratios) ** (1 / len(ratios)) if ratios else 1
            want[host, day] = (len(ratios), round(index, 6))
    assert {(r.retailer, r.day): (r.products, round(r.price_index, 6)) for r in price_index(versions, captures).collect()} == want
    assert price_index(versions, captures.limit(0)).collect() == []


def test_linked_skus_are_connected_components(spark):
    rng = random.Random(7)
    chain = [(f"c{rng.random()}", f"u{i // 2}", "site", f"i{(i + 1) // 2}") for i in range(60)]
    rows = [(f"s{rng.randrange(80)}", rng.choice([None, "", f"v{rng.randrange(90)}"]), rng.choice([None, "", "a", "b"]), rng.choice([None, "", f"{rng.randrange(60)}"])) for _ in range(150)]
    rows = chain + rows + rows[:20] + [("", "w", None, None), ("é", "w", "x", None)]
    name = {r[0]: r[0] for r in rows}
    marks = [(r[0], m) for r in rows for m in ([("u", r[1])] if r[1] else []) + ([(r[2], r[3], "")] if r[2] and r[3] else [])]
    for _ in range(len(name)):
        first = {}
        for sku, mark in marks:
            first[mark] = min(first.get(mark, name[sku]), name[sku])
        name |= {sku: min(name[sku], *(first[m] for s, m in marks if s == sku)) for sku, _ in marks}
    df = spark.createDataFrame(rows, "sku string, product_url string, source_site string, source_product_id string")
    got = {r.sku: (r.product_sku, r.skus) for r in link_skus(df).collect()}
    assert got == {sku: (of, list(name.values()).count(of)) for sku, of in name.items()}


def test_error_documents_do_not_overwrite_products(spark, scratch):
    # The request URL names the product where a payload does not, so one error document stands for many products.
    def capture(seq, item, body):
        url = f"https://www.mirakart.example/details?product_id={item}"
        return (seq, "ns", "run", url, START + dt.timedelta(minutes=seq), "px", 200, json.dumps({"response": body, "device_ip": str(seq)}), None)

    good = {"id": "7", "name": "Good", "price": 2}
    captures = [capture(1, "7", good), capture(2, "7", {"error": 1.0}), capture(3, "8", {"error": 1}), capture(4, "9", {"id": "9", "name": "Fine"}), capture(4, "9", {"id": "9", "name": "Fine"})]
    spark.createDataFrame(captures, API_RESPONSES).write.parquet(f"{scratch}/api_responses.parquet")
    spark.createDataFrame([], PRODUCT_CATALOG).write.parquet(f"{scratch}/product_catalog.parquet")
    got = {r.sku: (r.product_name, r.repaired) for r in upkeep.repair_catalog(spark, scratch).collect()}
    assert got == {"mirakart-7": ("Good", True), "mirakart-9": ("Fine", False)}


def test_repair_maps_every_capture_once(spark, scratch, monkeypatch):
    calls, mapped = [], ingest.normalized_captures
    for module in (ingest, upkeep):
        monkeypatch.setattr(module, "normalized_captures", lambda *given: calls.append(1) or mapped(*given))
    test_error_documents_do_not_overwrite_products(spark, scratch)
    assert len(calls) == 1
