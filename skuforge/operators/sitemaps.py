"""Sitemap discovery: documents to loc rows, breadth-first traversal, product URLs.

Captured sitemap documents form a graph (indexes link to child sitemaps, leaves
list product pages).  Traversal is breadth first per root with a file cap and
is cycle safe.  The driver loops over traversal *levels* only; each level is
one join of the current frontier with the loc edges, one anti-join against the
documents already visited and one ranking, so the work per level is
distributed whatever the number of documents.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import product_id
from ..session import materialize

LOC_SUFFIX = "loc"
SITEMAP_SUFFIX = ".xml"
ROOT_SUFFIX = "/sitemap.xml"

# The retailer's product-detail API, filled with a URL-encoded app version and product id.
API_URL_PREFIX = "https://www.mirakart.example/app-api/index.php/products/details?app_version="
DEFAULT_APP_VERSION = "8.6.6"
DEFAULT_MAX_FILES = 500

_LOCS_TYPE = T.StructType([
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("locs", T.ArrayType(T.StringType())),
])


def _locs_of(text):
    """(well_formed, locs) of one XML document: text of every element whose local name ends in 'loc'."""
    if text is None or text == "":
        return (None, None)
    try:
        root = ET.fromstring(text)
    except (ET.ParseError, ValueError):
        return (False, None)
    locs = []
    for elem in root.iter():
        tag = elem.tag if isinstance(elem.tag, str) else ""
        local = tag.rsplit("}", 1)[-1]
        if local.endswith(LOC_SUFFIX) and elem.text is not None:
            locs.append(elem.text.strip())
    return (True, locs)


@F.pandas_udf(_LOCS_TYPE)
def xml_locs(xml: pd.Series) -> pd.DataFrame:
    """Arrow-batched XML parse: per document, whether it is well formed and its loc texts in order."""
    parsed = [_locs_of(x) for x in xml]
    return pd.DataFrame({"well_formed": [p[0] for p in parsed], "locs": [p[1] for p in parsed]})


def latest_captures(docs: DataFrame) -> DataFrame:
    """One capture per sitemap_url: latest fetched_at, then non-null xml, then the greater xml text."""
    pick = F.max_by(
        F.struct("xml", "http_status"),
        F.struct("fetched_at", F.col("xml").isNotNull().alias("_has"), "xml"),
    )
    used = docs.groupBy("sitemap_url").agg(pick.alias("_c"))
    parsed = used.select("sitemap_url", "_c.xml", "_c.http_status").withColumn("_p", xml_locs(F.col("xml")))
    return parsed.select(
        "sitemap_url", "http_status",
        (F.col("xml").isNull() | (F.col("xml") == "")).alias("fetch_failed"),
        F.coalesce(F.col("_p.well_formed"), F.lit(False)).alias("well_formed"),
        F.col("_p.locs").alias("locs"),
    )


def explode_locs(documents: DataFrame) -> DataFrame:
    """One row per loc of each well-formed document: sitemap_url, pos (0-based), loc."""
    return documents.filter("well_formed").select(
        "sitemap_url", F.posexplode("locs").alias("pos", "loc")
    ).select("sitemap_url", F.col("pos").cast("int"), "loc")


def roots(documents: DataFrame) -> DataFrame:
    """Every captured sitemap URL ending in '/sitemap.xml'."""
    return documents.filter(F.col("sitemap_url").endswith(ROOT_SUFFIX)).select(F.col("sitemap_url").alias("root_url"))


def traverse(documents: DataFrame, max_files: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """Breadth-first visits per root: root_url, sitemap_url, visit_rank, depth, fetched.

    Level k+1 holds the '.xml' locs of level-k documents not yet visited from
    that root, first occurrence in (parent visit_rank, pos) order; ranks
    continue from the root's last rank.  Visits stop at ``max_files`` per root
    (``None`` means unlimited); unreadable documents are visited but add nothing.
    """
    cap = None if max_files is None else int(max_files)
    if cap is not None and cap <= 0:
        return roots(documents).select(
            "root_url", F.col("root_url").alias("sitemap_url"), F.lit(1).alias("visit_rank"),
            F.lit(0).alias("depth"), F.lit(False).alias("fetched"),
        ).limit(0)
    edges = explode_locs(documents).filter(F.col("loc").endswith(SITEMAP_SUFFIX)).select(
        F.col("sitemap_url").alias("_parent"), "pos", F.col("loc").alias("sitemap_url")
    )
    level = roots(documents).select(
        "root_url", F.col("root_url").alias("sitemap_url"), F.lit(1).alias("visit_rank"), F.lit(0).alias("depth")
    )
    visited = materialize(level)
    level = visited
    depth = 0
    while True:
        depth += 1
        children = level.select("root_url", F.col("sitemap_url").alias("_parent"), F.col("visit_rank").alias("_prank"))
        children = children.join(edges, "_parent").join(
            visited.select("root_url", "sitemap_url"), ["root_url", "sitemap_url"], "left_anti"
        )
        first = children.groupBy("root_url", "sitemap_url").agg(F.min(F.struct("_prank", "pos")).alias("_o"))
        last_rank = visited.groupBy("root_url").agg(F.max("visit_rank").alias("_base"))
        w = Window.partitionBy("root_url").orderBy("_o")
        new = first.join(last_rank, "root_url").select(
            "root_url", "sitemap_url", (F.col("_base") + F.row_number().over(w)).alias("visit_rank"),
            F.lit(depth).alias("depth"),
        )
        if cap is not None:
            new = new.filter(F.col("visit_rank") <= cap)
        new = materialize(new)
        if new.isEmpty():
            break
        visited = materialize(visited.unionByName(new))
        level = new
    fetched = documents.select("sitemap_url", (F.col("well_formed") & ~F.col("fetch_failed")).alias("fetched"))
    out = visited.join(fetched, "sitemap_url", "left").select(
        "root_url", "sitemap_url", F.col("visit_rank").cast("int"), F.col("depth").cast("int"),
        F.coalesce("fetched", F.lit(False)).alias("fetched"),
    )
    if cap is not None:
        out = out.filter(F.col("visit_rank") <= cap)
    return out


def product_pages(visits: DataFrame, documents: DataFrame) -> DataFrame:
    """Page locs of visited documents with a product id: root_url, sitemap_url, pos, loc, product_id, visit_rank."""
    locs = explode_locs(documents).filter(~F.col("loc").endswith(SITEMAP_SUFFIX))
    pages = visits.select("root_url", "sitemap_url", "visit_rank").join(locs, "sitemap_url")
    return pages.withColumn("product_id", product_id(F.col("loc"))).filter(F.col("product_id").isNotNull())


def api_url(pid, app_version: str = DEFAULT_APP_VERSION):
    """The product-detail API URL of a product id for one app version."""
    return F.concat(
        F.lit(API_URL_PREFIX), F.url_encode(F.lit(app_version)), F.lit("&product_id="), F.url_encode(pid)
    )


def cap_discovery(pages: DataFrame, max_products: int = 0, app_version: str = DEFAULT_APP_VERSION) -> DataFrame:
    """First N API URLs per root in visit then pos order, repeats counted; N = 0 keeps all."""
    w = Window.partitionBy("root_url").orderBy("visit_rank", "pos")
    ranked = pages.withColumn("rank", F.row_number().over(w).cast("int"))
    if max_products and max_products > 0:
        ranked = ranked.filter(F.col("rank") <= max_products)
    return ranked.select(
        "root_url", "rank", "sitemap_url", "pos", api_url(F.col("product_id"), app_version).alias("api_url"),
        "visit_rank",
    )
