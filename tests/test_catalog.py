import datetime as dt
import json

from pyspark.sql import functions as F

from skuforge.functions.text import plain_decimal
from skuforge.plans.ingest import plan_ingest
from skuforge.sources.tables import API_RESPONSES, PRODUCT_CATALOG, read_table

FLAT = "https://shop.lumenbox.example/api/items/{}.json"


def _capture(seq, sku, price, url_id=None, minute=0):
    body = json.dumps({"sku": sku, "name": "N", "price": price, "device_ip": f"10.0.0.{seq}"})
    return (seq, "ns", "run", FLAT.format(url_id or sku), dt.datetime(2026, 3, 1, 0, minute), "px-1", 200, body, None)


def _stored(spark, rows):
    full = [
        (sku, url, None, "N", price, None, None, None, None, None, None, payload,
         dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), "0" * 64)
        for sku, url, price, payload in rows
    ]
    return spark.createDataFrame(full, PRODUCT_CATALOG)


def test_changes_follow_one_by_one_upserts(spark):
    caps = spark.createDataFrame([
        _capture(1, "A", 1.0, minute=1), _capture(2, "A", 2.0, minute=2), _capture(3, "A", 1.0, minute=3),
        _capture(4, "B", 5.0, minute=4), _capture(5, "B", 5.0, minute=5), _capture(5, "B", 5.0, minute=5),
        _capture(6, "C", 7.0, minute=6),
    ], API_RESPONSES)
    stored_body = json.dumps({"price": 7.0, "name": "N", "sku": "C", "device_ip": "other"})
    catalog = _stored(spark, [("C", FLAT.format("C"), 7.0, stored_body)])
    plan = plan_ingest(caps, catalog)
    actions = {r.seq: r.action for r in plan.labelled.collect()}
    assert actions == {1: "inserted", 2: "updated", 3: "updated", 4: "inserted", 5: "unchanged", 6: "unchanged"}
    out = {r.sku: r for r in plan.catalog.collect()}
    assert out["A"].price_amount == 1.0 and out["A"].last_scraped_at == dt.datetime(2026, 3, 1, 0, 3)
    assert out["A"].first_scraped_at == dt.datetime(2026, 3, 1, 0, 1)
    assert out["B"].last_scraped_at == dt.datetime(2026, 3, 1, 0, 4)
    assert out["C"].version_hash == "0" * 64 and out["C"].last_scraped_at == dt.datetime(2026, 1, 2)


def test_url_owner_is_stored_row_then_lowest_seq(spark):
    caps = spark.createDataFrame([
        _capture(10, "X", 1.0, url_id="shared"), _capture(11, "Y", 1.0, url_id="shared"),
        _capture(12, "Z", 1.0, url_id="held"), _capture(13, "X", 2.0, url_id="shared"),
    ], API_RESPONSES)
    catalog = _stored(spark, [("OWNER", FLAT.format("held"), 1.0, "{}")])
    plan = plan_ingest(caps, catalog)
    reasons = {r.seq: r.reason for r in plan.outcomes.collect()}
    assert reasons == {10: None, 11: "url_conflict", 12: "url_conflict", 13: None}
    assert plan.catalog.filter(F.col("sku") == "Z").count() == 0


def test_replaying_the_result_changes_nothing(spark, data_root):
    d = f"{data_root}/sf0.001"
    caps = read_table(spark, d, "api_responses")
    once = plan_ingest(caps, read_table(spark, d, "product_catalog")).catalog
    rows_once = sorted(once.collect())
    twice = plan_ingest(caps, spark.createDataFrame(rows_once, PRODUCT_CATALOG)).catalog
    assert sorted(twice.collect()) == rows_once


def test_prices_as_plain_decimals(spark):
    prices = [1e30, 1e-13, 12.5, 100.0, 0.0, None, -3.25]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, price double")
    got = {r.i: r.text for r in rows.select("i", plain_decimal(F.col("price")).alias("text")).collect()}
    assert [got[i] for i in range(7)] == ["1" + "0" * 30, "0.0000000000001", "12.5", "100", "0", None, "-3.25"]


def test_owners_and_changes_are_found_without_the_bodies(spark):
    plan = plan_ingest(spark.createDataFrame([], API_RESPONSES), spark.createDataFrame([], PRODUCT_CATALOG))
    assert not {"body", "raw_payload"} & set(plan.valid.columns)
    assert {"body", "raw_payload"} <= set(plan.labelled.columns)
