import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skuforge.sources.ledger import Ledger, json_lines

SCHEMA = T.StructType([T.StructField("namespace", T.StringType()), T.StructField("seq", T.LongType())])


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_units_replace_only_their_own_parts(spark, scratch):
    ledger = Ledger(spark, scratch)
    assert ledger.latest("log", SCHEMA) is None and ledger.table("log", SCHEMA).count() == 0
    ledger.publish("one", {"log": rows(spark, ("a", 1), ("b/ =é", 2))}, {"log": "namespace"})
    ledger.publish("two", {"log": rows(spark, ("a", 3))}, {"log": "namespace"})
    ledger.publish("one", {"log": rows(spark, ("a", 1), ("7", 4))}, {"log": "namespace"})
    assert sorted(map(tuple, ledger.table("log", SCHEMA).collect())) == [("7", 4), ("a", 1), ("a", 3)]
    assert [tuple(r) for r in ledger.table("log", SCHEMA, "two").collect()] == [("a", 3)]
    assert ledger.latest("log", SCHEMA).count() == 2


def test_a_unit_that_stops_half_way_is_not_seen(spark, scratch):
    ledger = Ledger(spark, scratch)
    ledger.publish("one", {"catalog": rows(spark, ("a", 1))})
    broken = rows(spark, ("a", 1)).withColumn("seq", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        ledger.publish("two", {"catalog": rows(spark, ("a", 2)), "log": broken})
    assert ledger.latest("catalog", SCHEMA).collect()[0].seq == 1 and not ledger.has("log", "two")


def test_lines_hold_sorted_keys_and_nulls(spark, scratch):
    ledger = Ledger(spark, scratch)
    df = spark.sql("select 'x' b, cast(null as string) a, named_struct('z', 1, 'c', cast(null as int)) q")
    ledger.publish("one", {"notes": json_lines(df)})
    (line,) = ledger.lines("notes").collect()
    assert list(json.loads(line.value).items()) == [("a", None), ("b", "x"), ("q", {"c": None, "z": 1})]
    assert list(json.loads(line.value)["q"]) == ["c", "z"]
