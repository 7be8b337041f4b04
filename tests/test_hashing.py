from pyspark.sql import functions as F

from skuforge.functions.hashing import canonical_payload_text, with_canonical


def _canon(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.c for r in with_canonical(df, "c", canonical_payload_text(F.col("t"))).collect()]


def test_key_order_numbers_and_device_ip(spark):
    c = _canon(spark, [
        '{"b": 1, "a": {"y": 399, "x": [1, 2]}, "device_ip": "1.2.3.4"}',
        '{"a": {"x": [1, 2], "y": 399.0, "device_ip": {"v4": ["10.0.0.1", {"k": "]"}]}}, "b": 1e0}',
        '{"a": {"x": [2, 1], "y": 399}, "b": 1}',
        '{"a": {"x": [1, 2], "y": 399}, "b": 1, "note": "\\"device_ip\\":1"}',
        "not json",
    ])
    assert c[0] == c[1]
    assert c[0] != c[2]
    assert c[0] != c[3]
    assert c[4] != c[0] and c[4].endswith("not json")


def test_device_ip_goes_at_any_depth(spark):
    def nested(depth, value):
        return '{"k": ' * depth + value + "}" * depth

    texts = [f'{{"a": 1, "device_ip": {nested(d, v)}, "z": [{{"device_ip": {nested(d, v)}}}]}}' for d in (1, 7, 50) for v in ("1", '"]}"')]
    c = _canon(spark, texts + ['{"device_ip": [[[[[[[[1, 2], 3]]]]]]], "a": 1, "z": [{}]}', '{"a": 1, "z": [{}]}'])
    assert set(c) == {'{"a":1,"z":[{}]}'}


def test_numbers_compare_by_value(spark):
    c = _canon(spark, [
        '{"n": [1e7, 15e-1, 1e-13], "s": "1E7"}', '{"s": "1E7", "n": [10000000, 1.5, 0.0000000000001]}',
        '{"s": "10000000", "n": [10000000, 1.5, 0.0000000000001]}', "1E7, not json", None,
    ])
    assert c[0] == c[1] != c[2]
    assert c[3].endswith("1E7, not json") and c[4] is None
