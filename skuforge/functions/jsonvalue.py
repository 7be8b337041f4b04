"""JSON values as Spark VARIANT, read with Python-like truthiness.

Captured payloads are schemaless: the same key may hold a string, a number, an
object or nothing.  These helpers parse a body once into a VARIANT and answer
the questions the site mappings ask of each value: what kind is it, is it
truthy, what is it as text or as a price.  They are native SQL expressions over
named columns, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that cannot occur in a captured body; closing a body with it shows
# whether the JSON parser consumed the whole body.
END_MARK = "\u0000end-of-body\u0000"

# A price given as text must be wholly a decimal number, white space around allowed.
DECIMAL_TEXT = r"(?U)^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"

# Kinds as ``kind`` reports them; NUMBER_KINDS are the numeric ones.
NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def q(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_exact(text: Column) -> Column:
    """Parse text that is exactly one JSON value (white space around allowed) into a VARIANT.

    Returns null for anything else: invalid JSON, NaN or Infinity, several
    values, or a value followed by other text.  Spark's parser stops after the
    first complete value, so the body is wrapped as ``[body, END]`` and must
    come back as a two-element array ending with the marker.
    """
    mark_json = '"\\u0000end-of-body\\u0000"'
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + mark_json + "]")))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def member_sql(v: str, key: str) -> str:
    """SQL for an object member as a VARIANT; null when absent or when v is not an object."""
    return f"try_variant_get({q(v)}, {_sql_str('$[' + repr(key) + ']')}, 'variant')"


def kind_sql(v: str) -> str:
    """SQL for the kind of a VARIANT: OBJECT, OBJECT<> (empty), ARRAY, STRING, BOOLEAN, VOID or a number type."""
    return f"regexp_extract(schema_of_variant({q(v)}), '^(OBJECT<>|[A-Z]+)', 0)"


def truthy_sql(v: str, k: str) -> str:
    """SQL for Python truthiness: missing, null, false, 0, '', [] and {} are falsy."""
    vq, kq = q(v), q(k)
    nums = ", ".join(f"'{n}'" for n in NUMBER_KINDS)
    return (
        f"CASE WHEN {kq} IS NULL OR {kq} IN ('VOID', 'OBJECT<>') THEN false "
        f"WHEN {kq} = 'OBJECT' THEN true "
        f"WHEN {kq} = 'ARRAY' THEN try_variant_get({vq}, '$[0]', 'variant') IS NOT NULL "
        f"WHEN {kq} = 'STRING' THEN try_variant_get({vq}, '$', 'string') != '' "
        f"WHEN {kq} = 'BOOLEAN' THEN coalesce(try_variant_get({vq}, '$', 'boolean'), false) "
        f"WHEN {kq} IN ({nums}) THEN try_variant_get({vq}, '$', 'double') != 0 "
        f"ELSE true END"
    )


# JSON texts of the values that Python takes for false.
FALSY_TEXT = r'^(null|false|""|\[\]|\{\}|-?0(\.0*)?(E[+-]?\d+)?)$'


def short_truthy_sql(v: str) -> str:
    """The same as ``truthy_sql`` by the value's JSON text: one short expression, for members rather than whole payloads."""
    return f"NOT coalesce(to_json({q(v)}), 'null') RLIKE {_sql_str(FALSY_TEXT)}"


def is_object_sql(k: str) -> str:
    return f"{q(k)} IN ('OBJECT', 'OBJECT<>')"


def strict_bool_sql(v: str, k: str, value: bool) -> str:
    """SQL: true only when the value is the JSON boolean ``value`` (1 and "true" are not)."""
    return f"({q(k)} = 'BOOLEAN' AND try_variant_get({q(v)}, '$', 'boolean') = {str(value).lower()})"


def as_text_sql(v: str, k: str) -> str:
    """SQL for a scalar as text: numbers in plain decimal, booleans true or false; null for containers."""
    vq, kq = q(v), q(k)
    plain = (
        f"regexp_replace(regexp_replace(cast(try_variant_get({vq}, '$', 'decimal(38,12)') as string), "
        f"'(\\\\.\\\\d*?)0+$', '$1'), '\\\\.$', '')"
    )
    return (
        f"CASE WHEN {kq} IN ('STRING', 'BOOLEAN', 'BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DECIMAL') "
        f"THEN try_variant_get({vq}, '$', 'string') "
        f"WHEN {kq} IN ('DOUBLE', 'FLOAT') THEN coalesce({plain}, try_variant_get({vq}, '$', 'string')) "
        f"WHEN {kq} IN ('VOID', 'OBJECT', 'OBJECT<>', 'ARRAY') THEN NULL "
        f"ELSE try_variant_get({vq}, '$', 'string') END"
    )


def text_bad_sql(k: str) -> str:
    """SQL: an object or array where a text column expects a scalar."""
    return f"coalesce({q(k)} IN ('OBJECT', 'OBJECT<>', 'ARRAY'), false)"


def as_price_sql(v: str, k: str) -> str:
    """SQL for a JSON number, or a string wholly a decimal number, as DOUBLE; null otherwise."""
    vq, kq = q(v), q(k)
    nums = ", ".join(f"'{n}'" for n in NUMBER_KINDS)
    s = f"try_variant_get({vq}, '$', 'string')"
    return (
        f"CASE WHEN {kq} IN ({nums}) THEN try_variant_get({vq}, '$', 'double') "
        f"WHEN {kq} = 'STRING' AND {s} RLIKE {_sql_str(DECIMAL_TEXT)} "
        f"THEN try_cast(regexp_replace({s}, '(?U)^\\\\s+|\\\\s+$', '') AS double) END"
    )


def price_bad_sql(v: str, k: str) -> str:
    """SQL: a present, non-null price that is neither a number nor decimal text."""
    vq, kq = q(v), q(k)
    nums = ", ".join(f"'{n}'" for n in NUMBER_KINDS)
    s = f"try_variant_get({vq}, '$', 'string')"
    return (
        f"CASE WHEN {kq} IS NULL OR {kq} = 'VOID' OR {kq} IN ({nums}) THEN false "
        f"WHEN {kq} = 'STRING' THEN NOT coalesce({s} RLIKE {_sql_str(DECIMAL_TEXT)}, false) "
        f"ELSE true END"
    )


def kind(name: str) -> Column:
    return F.expr(kind_sql(name))


def truthy(v: str, k: str) -> Column:
    return F.expr(truthy_sql(v, k))
