"""Named ingestion queries over a folder of crawl tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import INSERTED, UPDATED, catalog_versions
from ..operators.matching import match_products as find_matches
from ..operators.normalize import BUILT_IN, ENVELOPE, FLAT, NESTED, SiteMapping, flat_fields, vstr
from ..operators.payloads import payload_shapes as find_shapes
from ..operators.responses import classify_blocks as add_block_type
from ..operators.responses import decode, decoded_payloads
from ..session import prepare
from ..sources.ledger import Ledger
from ..sources.tables import CATALOG_FIELDS, once_per_seq, read_table
from .ingest import normalized_captures, plan_ingest
from .publish import new_ledger, publish_ingest, published_attempts, published_catalog, published_dead_letters

NORMALIZED_COLUMNS = ["seq"] + CATALOG_FIELDS


def _inputs(spark: SparkSession, data_dir: str):
    prepare(spark)
    return read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "product_catalog")


def classify_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block type of every capture (one per seq): rate limit, ban, forbidden, captcha, HTML or none."""
    captures, _ = _inputs(spark, data_dir)
    return add_block_type(once_per_seq(captures)).select("seq", "url", "status_code", "block_type")


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each capture's parsed JSON payload, or the reason it has none."""
    captures, _ = _inputs(spark, data_dir)
    return decoded_payloads(once_per_seq(captures))


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and kind of value in the retailers' payloads, with its captures and first and last sighting."""
    captures, _ = _inputs(spark, data_dir)
    decoded = decode(once_per_seq(captures)).filter(F.col("reason").isNull())
    return find_shapes(decoded.select("url", "fetched_at", F.to_json("_v").alias("payload")))


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same products at other retailers in the refreshed catalog, with both prices."""
    captures, catalog = _inputs(spark, data_dir)
    return find_matches(plan_ingest(captures, catalog).catalog)


def _normalized(spark, data_dir, mappings=BUILT_IN, only=None) -> DataFrame:
    captures, _ = _inputs(spark, data_dir)
    df = normalized_captures(captures, mappings).filter(F.col("reason").isNull())
    if only is not None:
        df = df.filter(F.col("_route") == only)
    return df


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized catalog fields of every decoded capture, or normalize_error."""
    df = _normalized(spark, data_dir)
    return df.select(*NORMALIZED_COLUMNS, "error")


def normalize_envelope_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures routed to the primary retailer's envelope mapping."""
    df = _normalized(spark, data_dir, only=BUILT_IN.index(ENVELOPE))
    return df.select(*NORMALIZED_COLUMNS)


def normalize_nested_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures routed to the nested-document mapping, with normalize_error for misshapen ones."""
    df = _normalized(spark, data_dir, only=BUILT_IN.index(NESTED))
    return df.select(*NORMALIZED_COLUMNS, "error")


def normalize_flat_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures routed to the flat mapping of all other retailers."""
    df = _normalized(spark, data_dir, only=BUILT_IN.index(FLAT))
    return df.select(*NORMALIZED_COLUMNS, "error")


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejection reason (missing_sku, bad_type or null) of every normalized row."""
    df = _normalized(spark, data_dir).filter(F.col("error").isNull())
    return df.select("seq", "sku", "product_url", F.col("validation").alias("reason"))


def url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid captures whose product URL belongs to another SKU."""
    captures, catalog = _inputs(spark, data_dir)
    plan = plan_ingest(captures, catalog)
    return plan.valid.filter(F.col("owner_sku") != F.col("sku")).select("seq", "sku", "product_url", "owner_sku")


def content_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content version of every normalized capture and every stored catalog row."""
    captures, catalog = _inputs(spark, data_dir)
    from ..operators.catalog import capture_versions

    norm = normalized_captures(captures).filter(F.col("reason").isNull() & F.col("error").isNull())
    caps = capture_versions(norm).select(
        F.lit("capture").alias("source"), F.col("seq").cast("string").alias("id"), "sku",
        F.col("_hash").alias("version_hash"),
    )
    stored = catalog_versions(catalog).select(
        F.lit("catalog").alias("source"), F.col("sku").alias("id"), "sku", F.col("_hash").alias("version_hash"),
    )
    return caps.unionByName(stored)


def _ingested(spark: SparkSession, data_dir: str) -> tuple[Ledger, DataFrame]:
    """A fresh ledger with the results of ingesting all captures, and the catalog as it was before."""
    captures, catalog = _inputs(spark, data_dir)
    ledger = new_ledger(spark, "ingest")
    publish_ingest(ledger, "batch", captures, catalog)
    return ledger, catalog


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after hash-gated upserts of every successful capture, as published.

    The new snapshot, one dead letter for each failed capture and one attempt for
    each capture are written below ``spark.checkpoint.dir``.
    """
    ledger, catalog = _ingested(spark, data_dir)
    return published_catalog(ledger, catalog)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture that fails ingestion, with its first failure reason; stored by namespace."""
    ledger, _ = _ingested(spark, data_dir)
    return published_dead_letters(ledger)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful captures labelled inserted, updated or unchanged."""
    captures, catalog = _inputs(spark, data_dir)
    return plan_ingest(captures, catalog).labelled.select(
        "seq", "namespace", "run_id", "sku", "source_site", "product_name", "action"
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touched SKU: what the merge did, how many captures and changes, and its stamps."""
    ledger, catalog = _ingested(spark, data_dir)
    per_sku = published_attempts(ledger).filter(F.col("action").isNotNull()).groupBy("sku").agg(
        F.count("*").alias("captures"),
        F.count_if(F.col("action").isin(INSERTED, UPDATED)).alias("changes"),
        F.max(F.col("action") == INSERTED).alias("_inserted"),
        F.max(F.col("action") == UPDATED).alias("_updated"),
    )
    before = catalog.select("sku", F.col("last_scraped_at").alias("last_scraped_before"))
    after = published_catalog(ledger, catalog).select("sku", F.col("last_scraped_at").alias("last_scraped_after"))
    return per_sku.join(before, "sku", "left").join(after, "sku", "left").select(
        "sku",
        F.when(F.col("_inserted"), F.lit(INSERTED)).when(F.col("_updated"), F.lit(UPDATED))
        .otherwise(F.lit("unchanged")).alias("action"),
        F.col("captures").cast("bigint"), F.col("changes").cast("bigint"),
        "last_scraped_before", "last_scraped_after",
    )


def site_counts(catalog: DataFrame) -> DataFrame:
    """Catalog rows per source site (null as its own row) plus a '*' row with all rows."""
    per_site = catalog.groupBy("source_site").agg(F.count("*").alias("products"))
    total = catalog.agg(F.count("*").alias("products")).select(F.lit("*").alias("source_site"), "products")
    return per_site.unionByName(total)


def catalog_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per source site in the refreshed catalog, plus the total."""
    captures, catalog = _inputs(spark, data_dir)
    return site_counts(plan_ingest(captures, catalog).catalog)


def ingest_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures per namespace and outcome (action or failure reason) with their share."""
    captures, catalog = _inputs(spark, data_dir)
    outcomes = plan_ingest(captures, catalog).outcomes
    counted = outcomes.groupBy("namespace", F.coalesce("action", "reason").alias("outcome")).agg(
        F.count("*").alias("captures")
    )
    return counted.select(
        "namespace", "outcome", "captures",
        (F.col("captures") / F.sum("captures").over(_ns_window())).alias("share"),
    )


def _ns_window():
    from pyspark.sql import Window

    return Window.partitionBy("namespace")


def catalog_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, priced products and price range per site and brand of the refreshed catalog."""
    captures, catalog = _inputs(spark, data_dir)
    cat = plan_ingest(captures, catalog).catalog
    return cat.groupBy("source_site", "brand").agg(
        F.count("*").alias("products"),
        F.count("price_amount").alias("priced"),
        F.min("price_amount").alias("min_price"),
        F.max("price_amount").alias("max_price"),
        F.avg("price_amount").alias("avg_price"),
    )


def _corallane_fields(st, v, url):
    """A user mapping: the flat layout, labelled with its own source site."""
    fields = flat_fields(st, v, url)
    fields["source_site"] = vstr("corallane")
    return fields


# An added site mapping, registered ahead of the built-in ones.
CORALLANE = SiteMapping("corallane", lambda url: url.contains("corallane.example"), _corallane_fields)


def custom_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized captures with a user-registered mapping ahead of the built-in ones."""
    mappings = (CORALLANE,) + BUILT_IN
    df = _normalized(spark, data_dir, mappings)
    names = F.element_at(F.array(*[F.lit(m.name) for m in mappings]), F.col("_route") + 1)
    return df.select("seq", names.alias("mapping"), *CATALOG_FIELDS, "error")
