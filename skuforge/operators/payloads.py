"""Which fields and kinds of values the retailers' payloads hold, and since when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import host_of

SHAPES = "retailer string, path string, kind string, captures bigint, first_seen bigint, last_seen bigint"
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def shapes_of(document) -> set[tuple[str, str]]:
    """(path, kind) of every value in a parsed JSON document, at any depth."""
    found, waiting = set(), [("$", document)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", member) for member in value]
    return found


def _count_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: dict[tuple, list[int]] = {}
        for retailer, payload, at in zip(*(batch.column(c).to_pylist() for c in ("retailer", "payload", "at"))):
            for shape in shapes_of(json.loads(payload, parse_int=float)):
                count = seen.setdefault((retailer, *shape), [0, at, at])
                count[0] += 1
                count[1], count[2] = min(count[1], at), max(count[2], at)
        columns = list(zip(*[(*shape, *count) for shape, count in seen.items()])) or [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i < 3 else pa.int64()) for i, c in enumerate(columns)], names=[f.split()[0] for f in SHAPES.split(", ")])


def payload_shapes(decoded: DataFrame) -> DataFrame:
    """One row per retailer, path and kind: captures that hold such a value, and when it was first and last seen.

    ``decoded`` has url, fetched_at and payload (JSON text). Every payload is read
    once and counted where it is, so only the few distinct shapes are shuffled.
    """
    texts = decoded.select(host_of(F.col("url")).alias("retailer"), "payload", F.unix_micros("fetched_at").alias("at"))
    counted = texts.mapInArrow(_count_shapes, SHAPES).groupBy("retailer", "path", "kind").agg(
        F.sum("captures").alias("captures"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return counted.withColumns({c: F.timestamp_micros(c) for c in ("first_seen", "last_seen")})
