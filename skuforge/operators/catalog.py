"""Catalog rules: validation, URL ownership, content versions, change detection, merge.

The catalog keeps one row per SKU and a unique product URL.  A capture reaches
it only when it decodes, normalizes, validates and does not claim a URL owned
by another SKU.  Changes are detected as one-by-one upserts in arrival order
would see them, and the merge is hash gated: an equal version changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import canonical_json, canonical_payload_text, row_version_hash, with_canonical
from ..sources.tables import CATALOG_FIELDS, PRODUCT_CATALOG
from .ranges import previous

MISSING_SKU = "missing_sku"
BAD_TYPE = "bad_type"
URL_CONFLICT = "url_conflict"

INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"

STAMP_COLUMNS = ["first_scraped_at", "last_scraped_at", "version_hash"]
CATALOG_COLUMNS = CATALOG_FIELDS + STAMP_COLUMNS


def validation_reason(df: DataFrame) -> DataFrame:
    """Add ``validation`` to normalized rows: missing_sku, bad_type or null.

    An empty SKU is valid; a null one is not.  ``bad_type`` marks a row where a
    text column received an object or array, or the price was not a number or
    decimal text.
    """
    return df.withColumn(
        "validation",
        F.when(F.col("sku").isNull(), F.lit(MISSING_SKU)).when(F.col("_bad_type"), F.lit(BAD_TYPE)),
    )


def url_owners(valid: DataFrame, held: DataFrame) -> DataFrame:
    """Owner SKU of every product URL claimed by a valid row, and whether it is new.

    ``held`` has the product_url and sku of earlier owners, who keep their URLs; any
    other URL belongs to the SKU of its lowest-seq valid row.  Both sides are
    aggregated per URL before the join, so a URL claimed a million times costs
    one row here.
    """
    claims = valid.groupBy("product_url").agg(F.min_by("sku", "seq").alias("claim_sku"))
    stored = held.groupBy("product_url").agg(F.min("sku").alias("stored_sku"))
    return claims.join(stored, "product_url", "left").select(
        "product_url", F.coalesce("stored_sku", "claim_sku").alias("owner_sku"), F.col("stored_sku").isNull().alias("new_owner"),
    )


def with_url_conflicts(valid: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``owner_sku`` to valid rows; a row is a conflict when it differs from ``sku``."""
    return valid.join(owners.drop("new_owner"), "product_url", "left")


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Stored rows with ``_hash``: their version rehashed from the 12 fields."""
    return with_canonical(catalog, "_canon", canonical_payload_text(F.col("raw_payload"))).withColumn(
        "_hash", row_version_hash("_canon")
    ).drop("_canon")


def capture_versions(rows: DataFrame) -> DataFrame:
    """Normalized captures (with ``_payload`` VARIANT) with ``_hash``, their content version."""
    return with_canonical(rows, "_canon", canonical_json(F.col("_payload"))).withColumn(
        "_hash", row_version_hash("_canon")
    ).drop("_canon")


def label_changes(successes: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Label successful captures inserted, updated or unchanged, per SKU in seq order.

    The first capture of a SKU compares with the stored row's version (none:
    inserted); every later one with the previous successful capture, so A, B, A
    is updated twice and A, A is unchanged.  ``stored_hashes`` holds ``sku`` and
    ``_stored_hash``.
    """
    df = previous(successes, "sku", "_hash", "_before").join(stored_hashes, "sku", "left")
    known = F.coalesce("_before", "_stored_hash")
    action = F.when(known.isNull(), F.lit(INSERTED)).when(F.col("_hash") != known, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED))
    return df.withColumn("action", action).drop("_before")


def merge_catalog(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply labelled captures to the stored catalog: the hash-gated upsert.

    For each SKU the last inserted-or-updated capture supplies every column
    except ``sku`` and ``first_scraped_at`` (nulls included), with
    ``last_scraped_at`` its fetch time.  A new SKU's ``first_scraped_at`` is the
    fetch time of its inserting capture.  SKUs whose captures were all unchanged,
    and stored SKUs without captures, keep their stored row as it was.
    """
    changed = labelled.filter(F.col("action").isin(INSERTED, UPDATED))
    payload_cols = [c for c in CATALOG_FIELDS if c != "sku"]
    latest = changed.groupBy("sku").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in payload_cols], F.col("_hash").alias("version_hash"),
                     F.col("fetched_at").cast("timestamp_ntz").alias("last_scraped_at")),
            "seq",
        ).alias("_new"),
        F.min_by(F.col("fetched_at").cast("timestamp_ntz"), "seq").alias("_first_at"),
    )
    stored = catalog.select(*[F.col(c).alias(f"_old_{c}") if c != "sku" else F.col(c) for c in CATALOG_COLUMNS])
    merged = stored.join(latest, "sku", "full_outer")
    new = F.col("_new").isNotNull()
    cols = [F.col("sku")]
    for c in payload_cols + ["last_scraped_at", "version_hash"]:
        cols.append(F.when(new, F.col(f"_new.{c}")).otherwise(F.col(f"_old_{c}")).alias(c))
    cols.append(F.coalesce(F.col("_old_first_scraped_at"), F.col("_first_at")).alias("first_scraped_at"))
    out = merged.select(*cols)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_CATALOG.fields])
