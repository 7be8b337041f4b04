"""Block detection and decoding of captured API responses.

A capture is classified before anything parses it: a rate limit, a ban page or
a captcha is a failure even when the body happens to be valid JSON.  Decoding
then turns each remaining body into one JSON value, or a failure reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalue import kind, parse_exact, truthy
from ..functions.text import lstrip_ws

# The six block types, in the order their tests are applied.
RATE_LIMIT = "RATE_LIMIT"
IP_BAN = "IP_BAN"
FORBIDDEN_CONTENT = "FORBIDDEN_CONTENT"
CAPTCHA = "CAPTCHA"
UNEXPECTED_FORMAT = "UNEXPECTED_FORMAT"
NOT_BLOCKED = "NOT_BLOCKED"

# Text markers, matched on the lower-cased body.
BAN_MARKERS = ("access denied", "forbidden")
CAPTCHA_MARKERS = ("captcha", "are you a robot")
HTML_PREFIXES = ("<!doctype html>", "<html")


def _contains_any(text: Column, needles) -> Column:
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def block_type(status_code: Column, body: Column) -> Column:
    """Block type of one response; the first matching rule wins."""
    lowered = F.lower(F.coalesce(body, F.lit("")))
    head = lstrip_ws(lowered)
    html = F.lit(False)
    for prefix in HTML_PREFIXES:
        html = html | head.startswith(prefix)
    return (
        F.when(status_code == 429, F.lit(RATE_LIMIT))
        .when((status_code == 403) & _contains_any(lowered, BAN_MARKERS), F.lit(IP_BAN))
        .when(status_code == 403, F.lit(FORBIDDEN_CONTENT))
        .when(_contains_any(lowered, CAPTCHA_MARKERS), F.lit(CAPTCHA))
        .when(html, F.lit(UNEXPECTED_FORMAT))
        .otherwise(F.lit(NOT_BLOCKED))
    )


def classify_blocks(captures: DataFrame) -> DataFrame:
    """Add ``block_type`` to every capture."""
    return captures.withColumn("block_type", block_type(F.col("status_code"), F.col("body")))


def parse_bodies(rows: DataFrame, failed: Column | None = None) -> DataFrame:
    """Add the parsed ``_v`` (VARIANT) of each ``body`` and the failure ``reason``.

    Reasons, first match wins: ``failed``; ``invalid_json`` when the body is not exactly
    one JSON value; ``empty_payload`` for false, null, 0, '', [] or {}.  ``_v`` is kept only
    when the reason is null.
    """
    df = rows.withColumn("_v", parse_exact(F.coalesce(F.col("body"), F.lit(""))))
    df = df.withColumn("_vkind", kind("_v"))
    reason = F.when(F.col("_v").isNull(), F.lit("invalid_json")).when(~truthy("_v", "_vkind"), F.lit("empty_payload"))
    df = df.withColumn("reason", reason if failed is None else F.coalesce(failed, reason))
    return df.withColumn("_v", F.when(F.col("reason").isNull(), F.col("_v"))).drop("_vkind")


def decode(captures: DataFrame) -> DataFrame:
    """Add ``block_type``, the parsed ``_v`` and the failure ``reason`` of each capture.

    Ahead of the reasons of the body come the capture's own ``error``, a block type other
    than NOT_BLOCKED, and ``http_error`` for a status outside 200..299.
    """
    failed = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("block_type") != NOT_BLOCKED, F.col("block_type"))
        .when(~F.coalesce(F.col("status_code").between(200, 299), F.lit(False)), F.lit("http_error"))
    )
    return parse_bodies(classify_blocks(captures), failed)


def decoded_payloads(captures: DataFrame) -> DataFrame:
    """seq, url, reason and the payload written back as JSON text (null on failure)."""
    return decode(captures).select("seq", "url", "reason", F.to_json(F.col("_v")).alias("payload"))
