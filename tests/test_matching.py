import json
import random
import re

from pyspark.sql import functions as F

from skuforge.functions.text import plain_decimal
from skuforge.operators.matching import match_products
from skuforge.operators.payloads import shapes_of
from skuforge.plans import ingestion
from skuforge.sources.tables import PRODUCT_CATALOG, once_per_seq, read_table


def test_matches_equal_all_pairs(spark):
    rng = random.Random(8)
    hosts = ["https://a.example/", "HTTP://B.example?x", "c.example/none", "https://c.example#y", None, "x:///z"]
    rows = []
    for i in range(260):
        name = " ".join(rng.choice("aa bb cc dd ee ff gg".split()) for _ in range(rng.choice([0, 4, 5, 6, 9, 10])))
        name = rng.choice([name, name.upper(), None]) if i % 5 == 0 else name
        rows.append((f"s{i}", rng.choice(hosts), rng.choice([None, "Brand\u00a0X", "brand"]), name, float(i), "EUR", *[None] * 9))
    schema = PRODUCT_CATALOG.fieldNames()
    products = []
    for r in map(lambda r: dict(zip(schema, r)), rows):
        host = re.search(r"://([^/?#]+)", r["product_url"] or "")
        words = frozenset(f"{r['brand'] or ''} {r['product_name'] or ''}".lower().split())
        if host and words:
            products.append((r["sku"], host[1].lower(), words, r["price_amount"]))
    expected = {}
    for sku, host, words, price in products:
        for other, other_host, other_words, other_price in products:
            shared, union = len(words & other_words), len(words | other_words)
            if other_host != host and 5 * shared >= 4 * union:
                found = (-shared / union, other, host, price, other_price)
                expected[sku, other_host] = min(found, expected.get((sku, other_host), found))
    df = spark.createDataFrame([tuple(r) for r in rows], PRODUCT_CATALOG)
    got = {(r.sku, r.other_retailer): (-r.similarity, r.other_sku, r.retailer, r.price_amount, r.other_price_amount) for r in match_products(df).collect()}
    assert got == expected and any(v[0] == -0.8 for v in got.values())


def test_shapes_equal_a_walk_over_every_payload(spark, data_root):
    src = f"{data_root}/odd"
    decoded = {r.seq: r.payload for r in ingestion.decode_responses(spark, src).collect() if r.reason is None}
    expected = {}

    def walk(value, path, found):
        if isinstance(value, dict):
            found.add((path, "object"))
            for name in value:
                walk(value[name], path + "." + name, found)
        elif isinstance(value, list):
            found.add((path, "array"))
            for member in value:
                walk(member, path + "[]", found)
        else:
            found.add((path, "null" if value is None else "boolean" if value in (True, False) and isinstance(value, bool) else "string" if isinstance(value, str) else "number"))

    for r in once_per_seq(read_table(spark, src, "api_responses")).collect():
        if r.seq in decoded:
            found = set()
            walk(json.loads(r.body), "$", found)
            host = re.search(r"://([^/?#]+)", r.url)
            for shape in found:
                times = expected.setdefault((host and host[1].lower(), *shape), [])
                times.append(r.fetched_at)
    got = {(r.retailer, r.path, r.kind): (r.captures, r.first_seen, r.last_seen) for r in ingestion.payload_shapes(spark, src).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
    deep = json.loads("[" * 900 + "]" * 900)
    assert len(shapes_of(deep)) == 900


def test_numbers_as_plain_text_keep_all_digits(spark):
    rng = random.Random(9)
    numbers = [0.0, -0.0, 1.0, 100.0, 0.1234567890123, 0.12345678901234, 1e7, 1.5e7, 123456789.25, 1e22, 1.7e308, 5e-324, -2.5e-7, 1e-3]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randrange(-30, 30) for _ in range(300)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n double").select("n", plain_decimal(F.col("n")).alias("t")).collect()
    for r in rows:
        assert re.fullmatch(r"-?\d+(\.\d*[1-9])?", r.t), (r.n, r.t)
        assert float(r.t) == r.n and r.t != "-0"
