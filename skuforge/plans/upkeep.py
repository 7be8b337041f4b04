"""Jobs that keep a catalog sound: rebuilt fields, rows that error documents overwrote, lost values, split products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import histories, identity
from ..operators.catalog import CATALOG_COLUMNS, catalog_versions, validation_reason
from ..operators.normalize import BUILT_IN, normalize_routed
from ..operators.responses import parse_bodies
from ..session import materialize, prepare
from ..sources.ledger import Ledger
from ..sources.tables import API_RESPONSES, CATALOG_FIELDS, PRODUCT_CATALOG, read_table
from .ingest import normalized_captures, plan_ingest, plan_versioned, versioned_captures
from .publish import CATALOG, new_ledger, publish_outcomes, published_catalog

# Fields that a rebuild may change; the others identify the row or tell when it was captured.
MAPPED = [c for c in CATALOG_FIELDS if c not in ("sku", "product_url", "raw_payload")]
REBUILT, QUARANTINE = "rebuilt", "quarantine"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "product_catalog")


def remapped(catalog: DataFrame, mappings=BUILT_IN) -> DataFrame:
    """Stored rows with their fields as the site mappings give them today, ``result`` and ``changed_fields``.

    ``result`` is no_payload, a reason why the payload gives no product, other_sku, changed or
    same. Only changed rows get new values.
    """
    stored = F.struct(*[c for c in CATALOG_COLUMNS if c != "raw_payload"]).alias("stored")
    rows = catalog.select(stored, F.col("product_url").alias("url"), F.col("raw_payload").alias("body"))
    mapped = validation_reason(normalize_routed(rows, parse_bodies, mappings))
    mapped = materialize(mapped.select("stored", "body", "sku", *MAPPED, F.coalesce("reason", "error", "validation").alias("reason")))
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in sorted(MAPPED)]))
    result = (
        F.when(F.col("body").isNull(), F.lit("no_payload"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("sku") != F.col("stored.sku"), F.lit("other_sku"))
        .when(F.size("differing") > 0, F.lit("changed")).otherwise(F.lit("same"))
    )
    mapped = mapped.withColumn("differing", differing).withColumn("result", result)
    changed = F.col("result") == "changed"
    after = {c: F.when(changed, F.col(c)).otherwise(F.col(f"stored.{c}")) for c in MAPPED} | {"raw_payload": F.col("body")}
    columns = [after.get(c, F.col(f"stored.{c}")).alias(c) for c in PRODUCT_CATALOG.fieldNames()]
    return mapped.select(*columns, "result", F.when(changed, F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def publish_rebuilt(ledger: Ledger, unit: str, catalog: DataFrame, mappings=BUILT_IN) -> DataFrame:
    """Rebuild a catalog from its payloads, publish it as a new snapshot and return what happened to each row.

    Changed rows get the version of their new content; all others stay as they were stored.
    """
    rows = remapped(catalog, mappings)
    ledger.publish(unit, {REBUILT: rows})
    rows = ledger.table(REBUILT, rows.schema, unit)
    changed = catalog_versions(rows.filter("result = 'changed'")).withColumn("version_hash", F.col("_hash"))
    names = PRODUCT_CATALOG.fieldNames()
    ledger.publish(unit, {CATALOG: rows.filter("result <> 'changed'").select(names).unionByName(changed.select(names))})
    return rows


def backfill_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog rebuilt from its saved payloads with today's site mappings: what changed in each row.

    For use after a mapping was corrected: no product has to be fetched again. The new
    snapshot is written below ``spark.checkpoint.dir``.
    """
    _, catalog = _inputs(spark, data_dir)
    return publish_rebuilt(new_ledger(spark, "backfill"), "backfill", catalog).select("sku", "result", "changed_fields", *MAPPED)


def decoys(versioned: DataFrame) -> DataFrame:
    """The ``seq`` of captures whose document a retailer also served for another SKU, as it does with error pages."""
    documents = versioned.filter("pre_reason is null").select("seq", "sku", "_document")
    several = documents.groupBy("_document").agg(F.min("sku").alias("a"), F.max("sku").alias("b")).filter("a <> b").select("_document")
    return documents.join(several, "_document", "left_semi").select("seq")


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as if no error document had been ingested, and whether that gave a row back its content.

    The captures left out are published as a quarantine table beside the new snapshot,
    below ``spark.checkpoint.dir``. Every capture is mapped once, for both catalogs.
    """
    captures, catalog = _inputs(spark, data_dir)
    captures = versioned_captures(captures, documents=True)
    ledger = new_ledger(spark, "repair")
    rows = captures.withColumn("error", F.col("capture_error")).select(API_RESPONSES.fieldNames())
    ledger.publish("repair", {QUARANTINE: rows.join(decoys(captures), "seq", "left_semi")})
    left_out = ledger.table(QUARANTINE, T.StructType([API_RESPONSES["seq"]]))
    cleaned = plan_versioned(captures.join(left_out, "seq", "left_anti"), catalog)
    publish_outcomes(ledger, "repair", cleaned.outcomes, catalog)
    # A SKU's content is that of its last successful capture, else that of its stored row.
    last = lambda plan, name: plan.valid.filter("owner_sku = sku").groupBy("sku").agg(F.max_by("_hash", "seq").alias(name))
    contents = last(plan_versioned(captures, catalog), "_before").join(last(cleaned, "_after"), "sku", "full_outer")
    contents = contents.join(catalog_versions(catalog).select("sku", F.col("_hash").alias("_stored")), "sku", "left")
    same = F.coalesce("_before", "_stored").eqNullSafe(F.coalesce("_after", "_stored"))
    repaired = published_catalog(ledger, catalog).join(contents.select("sku", same.alias("_same")), "sku", "left")
    return repaired.select(*CATALOG_COLUMNS, (~F.coalesce("_same", F.lit(True))).alias("repaired"))


def _versions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    captures, catalog = _inputs(spark, data_dir)
    return captures, histories.product_versions(plan_ingest(captures, catalog).labelled, catalog)


def lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog values that a later capture overwrote with nothing, with the last good value of each."""
    return histories.lost_fields(_versions(spark, data_dir)[1])


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily price index per retailer, undisturbed by products that come and go."""
    captures, versions = _versions(spark, data_dir)
    return histories.price_index(versions, captures)


def link_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs of the stored catalog and all valid captures, joined where they are one product."""
    captures, catalog = _inputs(spark, data_dir)
    marks = ["sku", "product_url", "source_site", "source_product_id"]
    normalized = materialize(normalized_captures(captures).select(*marks, "pre_reason"))
    return identity.link_skus(catalog.select(marks).unionByName(normalized.filter("pre_reason is null").select(marks)))
