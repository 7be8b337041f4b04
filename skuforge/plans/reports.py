"""Named catalog and data-quality reports built on the ingestion plan and the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.jsonvalue import parse_exact
from ..functions.text import plain_decimal
from ..operators import frontier as Fr
from ..operators import sitemaps as S
from ..operators.catalog import INSERTED, UPDATED
from ..operators.ranges import running_max
from ..session import prepare
from ..sources.tables import SCHEMAS, once_per_seq, read_log, read_table
from .discovery import documents
from .ingest import plan_ingest


# Repeated deliveries per log, written independently in SQL.
DELIVERY_DUPLICATES_SQL = """
WITH t AS (
  SELECT 'api_responses' AS table_name, seq, count(*) AS n, count(DISTINCT to_json(r)) AS v
  FROM api_responses r GROUP BY seq
  UNION ALL
  SELECT 'frontier_log', seq, count(*), count(DISTINCT to_json(r)) FROM frontier_log r GROUP BY seq
  UNION ALL
  SELECT 'attempt_log', seq, count(*), count(DISTINCT to_json(r)) FROM attempt_log r GROUP BY seq)
SELECT table_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_seq,
       (sum(n) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_seq,
       count(*) FILTER (WHERE v > 1)::BIGINT AS conflicting_seq
FROM t GROUP BY table_name
"""


def _plan(spark: SparkSession, data_dir: str):
    prepare(spark)
    return plan_ingest(read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "product_catalog"))


def lookup_products(spark: SparkSession, data_dir: str, site: str = "mirakart", brands=None) -> DataFrame:
    """Stored catalog rows of one site whose brand is in a set (default: the site's three largest brands)."""
    prepare(spark)
    catalog = read_table(spark, data_dir, "product_catalog")
    of_site = catalog.filter(F.col("source_site") == site)
    if brands is None:
        counts = of_site.filter(F.col("brand").isNotNull()).groupBy("brand").count()
        chosen = counts.orderBy(F.col("count").desc(), F.col("brand")).limit(3).select("brand")
        return of_site.join(F.broadcast(chosen), "brand", "left_semi").select(*catalog.columns)
    return of_site.filter(F.col("brand").isin(list(brands)))


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows violating each catalog constraint, one row per check."""
    prepare(spark)
    c = read_table(spark, data_dir, "product_catalog")

    def repeated(column: str) -> F.Column:
        """Rows that share their value of a column with another row."""
        counts = c.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
        return F.coalesce(counts.filter("rows > 1").agg(F.sum("rows")).scalar(), F.lit(0))

    rules = {
        "missing_required": F.col("sku").isNull() | F.col("product_url").isNull() | F.col("first_scraped_at").isNull()
        | F.col("last_scraped_at").isNull() | F.col("version_hash").isNull(),
        "bad_version_hash": F.col("version_hash").isNotNull() & ~F.col("version_hash").rlike("^[0-9a-fA-F]{64}$"),
        "stamps_out_of_order": F.col("last_scraped_at") < F.col("first_scraped_at"),
        "raw_payload_not_json": F.col("raw_payload").isNotNull() & parse_exact(F.col("raw_payload")).isNull(),
    }
    totals = c.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    totals = totals.withColumns({"duplicate_sku": repeated("sku"), "duplicate_product_url": repeated("product_url")})
    checks = ["duplicate_sku", "duplicate_product_url", *rules]
    stacked = ", ".join(f"'{n}', `{n}`" for n in checks)
    return totals.selectExpr(f"stack({len(checks)}, {stacked}) as (check, violations)")


def delivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of a seq in each append-only log: rows, distinct seqs, repeats, conflicts."""
    prepare(spark)
    parts = []
    for name in ("api_responses", "frontier_log", "attempt_log"):
        t = read_table(spark, data_dir, name)
        # JSON would cut times to milliseconds.
        cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in SCHEMAS[name].fields]
        per_seq = t.groupBy("seq").agg(
            F.count("*").alias("n"),
            F.count_distinct(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})).alias("v"),
        )
        parts.append(per_seq.agg(
            F.lit(name).alias("table_name"),
            F.sum("n").cast("bigint").alias("rows"),
            F.count("*").cast("bigint").alias("distinct_seq"),
            (F.sum("n") - F.count("*")).cast("bigint").alias("redelivered"),
            F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_seq"),
            F.count_if(F.col("v") > 1).cast("bigint").alias("conflicting_seq"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                       ("rows", "distinct_seq", "redelivered", "repeated_seq", "conflicting_seq")])


def late_captures(spark: SparkSession, data_dir: str, lateness_seconds: int = 600) -> DataFrame:
    """Per namespace: captures, late captures and the greatest lag behind event time already seen."""
    prepare(spark)
    caps = read_log(spark, data_dir, "api_responses")
    times = caps.select("namespace", "seq", F.unix_micros("fetched_at").alias("_at"))
    # A capture is never behind itself, so it may count among the times already seen.
    seen = running_max(times, "namespace", {"_latest": F.col("_at")})
    lagged = seen.select("namespace", ((F.col("_latest") - F.col("_at")) / F.lit(1_000_000.0)).alias("lag"))
    return lagged.groupBy("namespace").agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("lag") > lateness_seconds).alias("late"),
        F.coalesce(F.max("lag"), F.lit(0.0)).alias("max_lag_seconds"),
    )


def stale_products(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Catalog SKUs without a successful capture in the last ``days`` days of the capture period."""
    plan = _plan(spark, data_dir)
    captures = read_table(spark, data_dir, "api_responses")
    cutoff = captures.agg((F.max("fetched_at") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_cutoff"))
    seen = plan.labelled.groupBy("sku").agg(F.max("fetched_at").alias("last_seen_at"))
    df = plan.catalog.select("sku", "source_site").join(seen, "sku", "left").withColumn("_k", F.lit(1))
    df = df.join(F.broadcast(cutoff.withColumn("_k", F.lit(1))), "_k")
    return df.filter(F.col("last_seen_at").isNull() | (F.col("last_seen_at") < F.col("_cutoff"))).select(
        "sku", "source_site", "last_seen_at"
    )


def version_history(plan, catalog: DataFrame) -> DataFrame:
    """One row per version of every SKU: the stored row (version 0) then each changing capture."""
    stored = catalog.select(
        "sku", F.lit(0).alias("_o"), F.lit(None).cast("bigint").alias("seq"),
        F.col("last_scraped_at").alias("valid_from"), "price_amount", "availability_status", "product_name",
        "brand", "image_url",
    )
    changes = plan.labelled.filter(F.col("action").isin(INSERTED, UPDATED)).select(
        "sku", F.lit(1).alias("_o"), "seq", F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"),
        "price_amount", "availability_status", "product_name", "brand", "image_url",
    )
    both = stored.unionByName(changes)
    w = Window.partitionBy("sku").orderBy("_o", "seq")
    has_stored = F.max(F.col("_o") == 0).over(Window.partitionBy("sku"))
    num = F.row_number().over(w) - F.when(has_stored, 1).otherwise(0)
    return both.withColumn("version_no", num.cast("int")).withColumn(
        "valid_to", F.lead("valid_from").over(w)
    )


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history of every SKU with validity intervals."""
    plan = _plan(spark, data_dir)
    hist = version_history(plan, read_table(spark, data_dir, "product_catalog"))
    return hist.select("sku", "version_no", "seq", "valid_from", "valid_to", "price_amount",
                       "availability_status", "product_name")


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of price, stock, name, brand and image between consecutive versions."""
    plan = _plan(spark, data_dir)
    hist = version_history(plan, read_table(spark, data_dir, "product_catalog"))
    w = Window.partitionBy("sku").orderBy("version_no")
    fields = ["price_amount", "availability_status", "product_name", "brand", "image_url"]
    prev = hist
    for f in fields:
        prev = prev.withColumn(f"_t_{f}", plain_decimal(F.col(f)) if f == "price_amount" else F.col(f))
        prev = prev.withColumn(f"_p_{f}", F.lag(f"_t_{f}").over(w))
    prev = prev.withColumn("_has_prev", F.lag("version_no").over(w).isNotNull())
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_p_{f}").alias("old_value"), F.col(f"_t_{f}").alias("new_value"))
        for f in fields
    ])
    rows = prev.filter(F.col("_has_prev") & (F.col("version_no") >= 1)).select(
        "sku", "seq", F.col("valid_from").alias("changed_at"), F.explode(entries).alias("_e")
    )
    return rows.filter(~F.col("_e.old_value").eqNullSafe(F.col("_e.new_value"))).select(
        "sku", "seq", "changed_at", "_e.field", "_e.old_value", "_e.new_value"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Price quartiles and tail percentiles per site of the refreshed catalog, within 1 % rank error."""
    plan = _plan(spark, data_dir)
    priced = plan.catalog.filter(F.col("price_amount").isNotNull())
    q = F.percentile_approx("price_amount", [0.25, 0.5, 0.9, 0.99], accuracy)
    g = priced.groupBy("source_site").agg(F.count("*").alias("priced"), q.alias("_q"))
    return g.select("source_site", "priced", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p90", "p99"])])


def approx_hot_urls(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most often captured URLs with their capture counts."""
    prepare(spark)
    caps = read_log(spark, data_dir, "api_responses")
    counts = caps.groupBy("url").agg(F.count("*").alias("approx_captures"))
    leaders = counts.orderBy(F.col("approx_captures").desc(), F.col("url")).limit(top)
    w = Window.orderBy(F.col("approx_captures").desc(), F.col("url"))
    return leaders.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "url", "approx_captures")


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products listed in sitemaps that the refreshed catalog does not hold."""
    plan = _plan(spark, data_dir)
    docs = documents(spark, data_dir)
    pages = S.product_pages(S.traverse(docs, None), docs)
    held = plan.catalog.filter(F.col("source_site") == "mirakart").select(
        F.col("source_product_id").alias("product_id")
    )
    gaps = pages.join(held, "product_id", "left_anti")
    return gaps.groupBy("product_id").agg(
        F.count("*").alias("occurrences"),
        F.min_by("sitemap_url", F.struct("root_url", "visit_rank", "pos")).alias("first_sitemap_url"),
    )


def namespace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per namespace: queue state, captures, ingestion results and worker attempts."""
    plan = _plan(spark, data_dir)
    queue = Fr.queue_metrics(Fr.frontier_state(read_log(spark, data_dir, "frontier_log"))).select(
        "namespace", "seen", "done", F.col("dlq").alias("dead")
    )
    ingest = plan.outcomes.groupBy("namespace").agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("reason").isNull()).alias("successes"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("sku"))).alias("skus"),
    )
    attempts = read_log(spark, data_dir, "attempt_log").groupBy("namespace").agg(
        F.count_if(F.col("status") != "empty").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
    )
    joined = queue.join(ingest, "namespace", "full_outer").join(attempts, "namespace", "full_outer")
    cols = ["seen", "done", "dead", "captures", "successes", "skus", "attempts", "failures"]
    return joined.select("namespace", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
