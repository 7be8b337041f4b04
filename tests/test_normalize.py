import json

from pyspark.sql import functions as F

from skuforge.operators.normalize import BUILT_IN, normalize_routed
from skuforge.operators.responses import decode

ENV = "https://www.mirakart.example/app-api/index.php/products/details?app_version=8.6.6&product_id="


def _normalize(spark, rows):
    df = spark.createDataFrame(
        [(i, url, 200, json.dumps(body) if not isinstance(body, str) else body, None) for i, (url, body) in enumerate(rows)],
        "seq bigint, url string, status_code int, body string, error string",
    )
    out = normalize_routed(df, decode, BUILT_IN).select("*", F.col("_bad_type").alias("bad")).drop("_v", "_payload")
    return {r.seq: r for r in out.collect()}


def test_envelope_fallbacks(spark):
    got = _normalize(spark, [
        (ENV + "40417", {"status": "ok", "response": {"name": "Rose Balm", "url": "/rose-balm/p/40417?pps=7", "final_price": 0,
                                                       "price": 12, "in_stock": None, "is_in_stock": True,
                                                       "availability": "limited"}}),
        (ENV + "77", {"status": "error", "response": None}),
        (ENV + "5", {"response": {"id": 0, "sku_code": "", "url": "item-5/", "brand": {"name": "", "displayName": "B"},
                                  "mrp": 0, "is_saleable": False, "carousel": [{"image": "i.jpg"}]}}),
        (ENV + "9", {"response": {"product_id": 9, "brand_name": "N", "offer_price": "12.50", "in_stock": True,
                                  "images": ["a.jpg", "b.jpg"], "currency": ""}}),
    ])
    a = got[0]
    assert a.sku == "mirakart-40417"
    assert a.product_url == "https://www.mirakart.example/rose-balm/p/40417?pps=7"
    assert a.price_amount == 12.0
    assert a.availability_status == "limited"
    assert a.source_site == "mirakart" and a.source_product_id == "40417"
    b = got[1]
    assert b.sku == "mirakart-77" and b.product_url == "https://www.mirakart.example/p/77"
    assert b.brand is None and b.currency == "INR"
    c = got[2]
    assert c.source_product_id == "5"
    assert c.sku == "mirakart-5"
    assert c.product_url == "https://www.mirakart.example/item-5/p/5"
    assert c.brand == "B"
    assert c.price_amount == 0.0
    assert c.availability_status == "OutOfStock"
    assert c.image_url == "i.jpg"
    d = got[3]
    assert d.price_amount == 12.5 and d.availability_status == "InStock" and d.image_url == "a.jpg"
    assert d.brand == "N" and d.currency == "INR" and d.sku == "mirakart-9"


def test_nested_and_flat_mappings(spark):
    got = _normalize(spark, [
        ("https://www.velvora.example/api/v3/products/V1",
         {"sku": "V1", "displayName": "X", "brand": {"displayName": "Br"},
          "currentSku": {"listPrice": 3.5, "isSellable": 1, "ingredientDesc": "aqua"},
          "primaryProductImage": {"url": "u.jpg"}}),
        ("https://www.velvora.example/api/v3/products/V2", {"sku": "V2", "brand": None}),
        ("https://www.velvora.example/api/v3/products/V3", [1, 2]),
        ("https://api.corallane.example/api/items/1.json",
         {"id": 1, "sku": "C1", "name": {"en": "x"}, "price": "$6.50", "brand": "Z"}),
        ("https://WWW.MIRAKART.EXAMPLE/p?product_id=3", {"id": 0, "sku": "F3", "price": " 7 "}),
    ])
    assert got[0].sku == "V1" and got[0].availability_status == "InStock" and got[0].price_amount == 3.5
    assert got[0].source_site == "velvora" and got[0].error is None
    assert got[1].error == "normalize_error" and got[1].sku is None
    assert got[2].error == "normalize_error"
    flat = got[3]
    assert flat.product_name is None and flat.price_amount is None and flat.bad
    assert flat.source_site is None and flat.source_product_id == "1"
    upper = got[4]
    assert upper.sku == "F3" and upper.source_product_id is None and upper.price_amount == 7.0 and not upper.bad
