"""Endpoint discovery from browser network logs.

Requests that hit API-like paths are kept with only the headers worth knowing
about, credentials masked, and grouped into an inventory of endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Substrings of a request URL that mark an API call (case-sensitive).
API_MARKERS = ("/api/", "/v2/", "graphql")
# Headers kept (compared in lower case); the credential ones are masked.
KEPT_HEADERS = ("authorization", "x-api-key", "x-csrf-token", "user-agent")
MASKED_HEADERS = ("authorization", "x-api-key", "x-csrf-token")
MASK = "****"

URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)([^?#]*)"


def api_requests(requests: DataFrame) -> DataFrame:
    """Requests whose URL contains an API marker."""
    cond = F.lit(False)
    for marker in API_MARKERS:
        cond = cond | F.col("url").contains(marker)
    return requests.filter(cond)


def kept_headers(headers) -> F.Column:
    """Only the interesting headers, lower-cased, credentials masked.

    When two kept keys differ only in case, the value of the key first in
    code-point order wins.  A null or empty map gives an empty map.
    """
    entries = F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lower(e["key"]).alias("k"), e["key"].alias("orig"), e["value"].alias("v")),
    )
    entries = F.filter(entries, lambda e: e["k"].isin(*KEPT_HEADERS))
    entries = F.array_sort(entries)
    firsts = F.filter(
        entries,
        lambda e, i: (i == 0) | (e["k"] != F.element_at(entries, i)["k"]),
    )
    masked = F.transform(
        firsts,
        lambda e: F.struct(
            e["k"].alias("key"),
            F.when(e["k"].isin(*MASKED_HEADERS) & e["v"].isNotNull(), F.lit(MASK)).otherwise(e["v"]).alias("value"),
        ),
    )
    return F.map_from_entries(masked)


def discover(requests: DataFrame) -> DataFrame:
    """API-like requests: seq, method as captured, url and the kept headers."""
    return api_requests(requests).select("seq", "method", "url", kept_headers(F.col("headers")).alias("headers"))


def inventory(discovered: DataFrame) -> DataFrame:
    """Distinct endpoints (method, host, path with digit runs as {n}) with counts and header names."""
    host = F.lower(F.regexp_extract("url", URL_PARTS, 1))
    path = F.regexp_replace(F.regexp_extract("url", URL_PARTS, 2), "[0-9]+", "{n}")
    df = discovered.select(F.upper("method").alias("method"), host.alias("host"), path.alias("path"),
                           "captured_at", F.map_keys("headers").alias("_names"))
    g = df.groupBy("method", "host", "path").agg(
        F.count("*").alias("requests"), F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"), F.collect_set("_names").alias("_sets"),
    )
    return g.select("method", "host", "path", "requests", "first_seen", "last_seen",
                    F.array_sort(F.array_distinct(F.flatten("_sets"))).alias("header_names"))
