"""Named discovery queries: sitemaps to product API URLs and new frontier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators import sitemaps as S
from ..operators.frontier import ENQUEUED, next_ids
from ..operators.ranges import numbered
from ..session import materialize, prepare
from ..sources.tables import read_table
from .publish import append_frontier, new_ledger

DEFAULT_NAMESPACE = "mirakart_run_1k"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The used capture of every sitemap URL, parsed once."""
    prepare(spark)
    return materialize(S.latest_captures(read_table(spark, data_dir, "sitemap_docs")))


def explode_sitemap_locs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loc entry of each captured sitemap, in document order."""
    return S.explode_locs(documents(spark, data_dir))


def traverse_sitemaps(spark: SparkSession, data_dir: str, max_files: int | None = S.DEFAULT_MAX_FILES) -> DataFrame:
    """Breadth-first visits from every root within the file cap."""
    return S.traverse(documents(spark, data_dir), max_files)


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids of page locs in all visited documents (no file cap)."""
    docs = documents(spark, data_dir)
    pages = S.product_pages(S.traverse(docs, None), docs)
    return pages.select("root_url", "sitemap_url", "pos", "loc", "product_id")


def product_api_urls(spark: SparkSession, data_dir: str, app_version: str = S.DEFAULT_APP_VERSION) -> DataFrame:
    """The product-detail API URL of every discovered product page."""
    docs = documents(spark, data_dir)
    pages = S.product_pages(S.traverse(docs, None), docs)
    return pages.select("root_url", "sitemap_url", "pos", "product_id", S.api_url(F.col("product_id"), app_version).alias("api_url"))


def _capped(spark, data_dir, max_files, max_products, app_version):
    docs = documents(spark, data_dir)
    visits = materialize(S.traverse(docs, max_files))
    capped = S.cap_discovery(S.product_pages(visits, docs), max_products, app_version)
    return docs, visits, capped


def cap_discovery(spark: SparkSession, data_dir: str, max_files: int = S.DEFAULT_MAX_FILES,
                  max_products: int = 1000, app_version: str = S.DEFAULT_APP_VERSION) -> DataFrame:
    """First N product API URLs of each root's traversal, before deduplication."""
    _, _, capped = _capped(spark, data_dir, max_files, max_products, app_version)
    return capped.select("root_url", "rank", "sitemap_url", "pos", "api_url")


def api_urls(spark: SparkSession, data_dir: str, app_version: str = S.DEFAULT_APP_VERSION,
             max_files: int = S.DEFAULT_MAX_FILES, max_products: int = 0) -> DataFrame:
    """Every root's product API URLs in traversal order, within the caps."""
    return _capped(spark, data_dir, max_files, max_products, app_version)[2]


def seed_rows(capped: DataFrame, frontier: DataFrame, namespace: str) -> DataFrame:
    """Frontier rows admitted by a seeding run, in admission order, with their root."""
    seen = frontier.filter(F.col("namespace") == namespace).select(strip_ws(F.col("url")).alias("url"))
    cand = capped.select("root_url", "rank", strip_ws(F.col("api_url")).alias("url")).filter(
        F.col("url").isNotNull() & (F.col("url") != "")
    )
    fresh = cand.join(seen.distinct(), "url", "left_anti")
    first = fresh.groupBy("url").agg(F.min(F.struct("root_url", "rank")).alias("_o"))
    batch_id, seq = next_ids(frontier)
    return numbered(first.select("url", "_o.*"), ["root_url", "rank"], "_admitted").select(
        F.lit(namespace).alias("namespace"), "url", batch_id.alias("batch_id"), (seq + F.col("_admitted")).alias("seq"),
        F.lit(ENQUEUED).alias("event"), "root_url",
    )


def seed_frontier(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE,
                  app_version: str = S.DEFAULT_APP_VERSION, max_files: int = S.DEFAULT_MAX_FILES,
                  max_products: int = 0) -> DataFrame:
    """New enqueued rows for every discovered API URL never seen in the namespace, as appended to the log."""
    _, _, capped = _capped(spark, data_dir, max_files, max_products, app_version)
    frontier = read_table(spark, data_dir, "frontier_log")
    return append_frontier(new_ledger(spark, "seed"), "seed", seed_rows(capped, frontier, namespace).drop("root_url"))


def seed_summary(spark: SparkSession, data_dir: str, namespace: str = DEFAULT_NAMESPACE,
                 app_version: str = S.DEFAULT_APP_VERSION, max_files: int = S.DEFAULT_MAX_FILES,
                 max_products: int = 0) -> DataFrame:
    """Per root: sitemaps visited, products found and URLs newly queued by a seeding run."""
    _, visits, capped = _capped(spark, data_dir, max_files, max_products, app_version)
    frontier = read_table(spark, data_dir, "frontier_log")
    found = capped.groupBy("root_url").agg(F.count("*").alias("products_found"), F.max("visit_rank").alias("_last"))
    visited = visits.groupBy("root_url").agg(F.count("*").alias("_all"))
    queued = seed_rows(capped, frontier, namespace).groupBy("root_url").agg(F.count("*").alias("queued_new"))
    per_root = visited.join(found, "root_url", "left").join(queued, "root_url", "left")
    capped_visits = (
        F.when(F.lit(max_products > 0) & (F.col("products_found") >= F.lit(max(max_products, 1))), F.col("_last"))
        .otherwise(F.col("_all"))
    )
    return per_root.select(
        "root_url", capped_visits.cast("bigint").alias("sitemaps_visited"),
        F.coalesce("products_found", F.lit(0)).cast("bigint").alias("products_found"),
        F.coalesce("queued_new", F.lit(0)).cast("bigint").alias("queued_new"),
    )


def sitemap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visited sitemap documents that could not be read: missing, fetch_failed or malformed."""
    docs = documents(spark, data_dir)
    visits = S.traverse(docs, None)
    joined = visits.join(docs, "sitemap_url", "left")
    problem = (
        F.when(F.col("fetch_failed").isNull(), F.lit("missing"))
        .when(F.col("fetch_failed"), F.lit("fetch_failed"))
        .when(~F.col("well_formed"), F.lit("malformed"))
    )
    return joined.select("root_url", "sitemap_url", problem.alias("problem"), "http_status").filter(
        F.col("problem").isNotNull()
    )
