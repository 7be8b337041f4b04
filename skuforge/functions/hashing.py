"""Content versions: a digest that is equal exactly when catalog content is equal.

Two product rows are the same version when their 12 catalog fields are equal,
with the raw payload compared as a JSON value: object key order ignored, array
order kept, numbers by value, and every ``device_ip`` member removed at any
depth, since that field changes on every fetch without the product changing.

The payload is brought to one canonical text: ``to_json`` of a VARIANT writes object
keys sorted and compact; regular expressions remove ``device_ip`` members of usual depth
and write ``100.0`` like the integer ``100``.  Only texts that then still hold a
``device_ip`` member or a number with an exponent go through a vectorized function.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import CATALOG_FIELDS
from .jsonvalue import parse_exact

# Levels of a device_ip value that the regular expression covers; deeper ones are removed token by token.
NATIVE_DEPTH = 6

_STR = r'"(?:[^"\\]++|\\.)*+"'
_PLAIN = r'[^"\[\]{}]'


def _container(depth: int) -> str:
    """A JSON array or object nested at most ``depth`` levels, strings respected."""
    inner = rf"(?:{_STR}|{_PLAIN})*+"
    pattern = rf"[\[{{]{inner}[\]}}]"
    for _ in range(depth - 1):
        inner = rf"(?:{_STR}|{pattern}|{_PLAIN})*+"
        pattern = rf"[\[{{]{inner}[\]}}]"
    return pattern


_VALUE = rf"(?:{_STR}|{_container(NATIVE_DEPTH)}|[^,{{}}\[\]\"]++)"
_MEMBER = rf'"device_ip":{_VALUE}'
# Remove a device_ip member with the comma that separates it from its neighbour.
DROP_DEVICE_IP = rf",{_MEMBER}|(?<=\{{){_MEMBER},?"
# Outside strings, a number such as 100.0 is written 100 (strings are matched and kept).
INTEGRAL_DOUBLE = rf'({_STR})|(?<=[:\[,])(-?\d+)\.0(?=[,\]}}])'

# Marks a stored payload that is not valid JSON, so it can never equal a JSON text.
_NOT_JSON = "\u0001"

# What the native steps may leave over; a match inside a string does no harm.
_UNSETTLED = r'"device_ip":|\dE-?\d'
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^"{}\[\],:]+', re.DOTALL)


def plain_number(token: str) -> str:
    """A number as plain decimal text without an exponent or trailing zeros."""
    text = format(Decimal(token), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def settled(text: str) -> str:
    """Compact JSON text without ``device_ip`` members at any depth, and with plain numbers."""
    tokens, out, i = _TOKEN.findall(text), [], 0
    while i < len(tokens):
        token = tokens[i]
        if token == '"device_ip"' and tokens[i + 1 : i + 2] == [":"]:
            i, depth = i + 2, 0
            while True:
                depth += (tokens[i] in "{[") - (tokens[i] in "}]")
                i += 1
                if depth == 0:
                    break
            # One of the commas around the member goes with it.
            if out[-1] == ",":
                out.pop()
            elif tokens[i] == ",":
                i += 1
            continue
        out.append(plain_number(token) if "E" in token and token[0] in "-0123456789" else token)
        i += 1
    return "".join(out)


@F.pandas_udf(T.StringType())
def _settle(texts: pd.Series) -> pd.Series:
    return texts.map(settled, na_action="ignore")


def _is_open(native: Column) -> Column:
    """Whether the native steps may have left something over in a canonical text."""
    return F.coalesce(native.rlike(_UNSETTLED) & ~native.startswith(_NOT_JSON), F.lit(False))


def with_canonical(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``name``: the native canonical text, finished where the native steps left something over."""
    df, native = df.withColumn(name, text), F.col(name)
    return df.withColumn(name, F.coalesce(_settle(F.when(_is_open(native), native)), native))


def with_native_version(df: DataFrame, text: Column, documents: bool = False) -> DataFrame:
    """Add ``_hash`` where native functions can give it, and ``_open``, the text to finish, elsewhere.

    ``documents`` adds ``_document`` in the same way: a digest of the canonical text alone.
    """
    df = df.withColumn("_open", text)
    df = df.withColumn("_hash", F.when(~_is_open(F.col("_open")), row_version_hash("_open")))
    if documents:
        df = df.withColumn("_document", F.when(F.col("_hash").isNotNull(), F.sha2("_open", 256)))
    return df.withColumn("_open", F.when(F.col("_hash").isNull(), F.col("_open")))


def with_finished_version(df: DataFrame) -> DataFrame:
    """Complete ``with_native_version`` on stored rows; only those with an open text pass through Python."""
    left = df.filter(F.col("_open").isNotNull())
    if left.isEmpty():
        return df.drop("_open")
    finished = left.withColumn("_open", _settle("_open")).withColumn("_hash", row_version_hash("_open"))
    if "_document" in df.columns:
        finished = finished.withColumn("_document", F.sha2("_open", 256))
    return df.filter(F.col("_open").isNull()).unionByName(finished).drop("_open")


def canonical_json(v: Column) -> Column:
    """Canonical text of a VARIANT as far as native functions bring it; ``with_canonical`` finishes it."""
    text = F.to_json(v)
    text = F.regexp_replace(text, DROP_DEVICE_IP, "")
    return F.regexp_replace(text, INTEGRAL_DOUBLE, "$1$2")


def canonical_payload_text(raw: Column) -> Column:
    """Canonical text of a stored payload string; invalid JSON is compared as raw text."""
    parsed = parse_exact(raw)
    return F.when(raw.isNull(), F.lit(None)).when(
        parsed.isNotNull(), canonical_json(parsed)
    ).otherwise(F.concat(F.lit(_NOT_JSON), raw))


def version_hash(fields: dict[str, Column], canonical_payload: Column) -> Column:
    """SHA-256 hex of the 11 typed catalog fields plus the canonical payload."""
    parts = [fields[name].alias(name) for name in CATALOG_FIELDS if name != "raw_payload"]
    parts.append(canonical_payload.alias("raw_payload"))
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)


def row_version_hash(canonical_payload_col: str = "_canon") -> Column:
    """Version hash of a DataFrame row holding the catalog fields and a canonical payload column."""
    return version_hash({name: F.col(name) for name in CATALOG_FIELDS}, F.col(canonical_payload_col))
