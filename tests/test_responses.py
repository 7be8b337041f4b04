from pyspark.sql import functions as F

from skuforge.operators.responses import decode

SCHEMA = "seq bigint, status_code int, body string, error string"


def _reasons(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("url", F.lit("https://x.example/a"))
    out = decode(df).select("seq", "block_type", "reason", F.to_json("_v").alias("payload"))
    return {r.seq: r for r in out.collect()}


def test_block_types_follow_rule_order(spark):
    got = _reasons(spark, [
        (1, 429, "come back later", None),
        (2, 200, "One more step: type the letters of the Captcha", None),
        (3, 200, "<html lang='en'><title>Lumenbox - lamps and light</title></html>", None),
        (4, 200, '[{"sku": "L-17", "price": 4}]', None),
        (5, 200, '{"note": "<html-safe>"}', None),
        (6, 403, "<h1>15</h1> Access denied for your network", None),
        (7, 403, "nope", None),
        (8, 200, '{"hint": "no reCAPTCHA here"}', None),
        (9, 404, "  <!DOCTYPE html><p>", None),
        (10, None, None, None),
    ])
    assert got[1].block_type == "RATE_LIMIT"
    assert got[2].block_type == "CAPTCHA"
    assert got[3].block_type == "UNEXPECTED_FORMAT"
    assert got[4].block_type == "NOT_BLOCKED"
    assert got[5].block_type == "NOT_BLOCKED"
    assert got[6].block_type == "IP_BAN"
    assert got[7].block_type == "FORBIDDEN_CONTENT"
    assert got[8].block_type == "CAPTCHA"
    assert got[9].block_type == "UNEXPECTED_FORMAT"
    assert got[10].block_type == "NOT_BLOCKED"


def test_decode_reasons(spark):
    got = _reasons(spark, [
        (1, None, None, "transport"),
        (2, 500, '{"a": 1}', None),
        (3, 200, '{"a": 1} trailing', None),
        (4, 200, '{"a": NaN}', None),
        (5, 200, "{}", None),
        (6, 200, "0", None),
        (7, 200, '""', None),
        (8, 200, '  {"a": 1, "a": 2}  ', None),
        (9, 200, '"0"', None),
        (10, 200, "{'single': 'quotes'}", None),
        (11, 201, "[1]", None),
        (12, 200, "1] [2", None),
    ])
    assert got[1].reason == "transport"
    assert got[2].reason == "http_error"
    assert got[3].reason == "invalid_json"
    assert got[4].reason == "invalid_json"
    assert got[5].reason == "empty_payload"
    assert got[6].reason == "empty_payload"
    assert got[7].reason == "empty_payload"
    assert got[8].reason is None and got[8].payload == '{"a":2}'
    assert got[9].reason is None
    assert got[10].reason == "invalid_json"
    assert got[11].reason is None
    assert got[12].reason == "invalid_json"
