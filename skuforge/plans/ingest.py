"""Ingestion: captured API responses to catalog, dead letters and attempt rows.

One plan serves every ingestion report.  Per capture (once per seq) it decides
an outcome in a fixed order (transport error, block, HTTP status, JSON, empty
payload, site mapping, validation, URL ownership); successes are labelled
inserted, updated or unchanged per SKU in seq order and merged onto the stored
catalog with a hash gate.

Shuffles of whole captures: one on ``seq`` to drop repeated deliveries, one to
join them with what was decided.  URL ownership and change labelling shuffle only
keys and content versions, by ``product_url`` and ``sku``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import canonical_json, with_finished_version, with_native_version
from ..operators.catalog import (
    URL_CONFLICT, catalog_versions, label_changes, merge_catalog,
    url_owners, validation_reason, with_url_conflicts,
)
from ..operators.normalize import BUILT_IN, normalize_routed
from ..operators.responses import decode
from ..session import stored
from ..sources.tables import CATALOG_FIELDS, once_per_seq

CAPTURE_COLUMNS = ["seq", "namespace", "run_id", "url", "fetched_at", "proxy_id", "status_code", "body", "error"]


def normalized_captures(captures: DataFrame, mappings=BUILT_IN) -> DataFrame:
    """Captures (once per seq) with block type, decode reason, normalized fields and validation."""
    def decode_step(rows: DataFrame) -> DataFrame:
        return decode(rows).withColumnRenamed("error", "capture_error")

    df = validation_reason(normalize_routed(once_per_seq(captures), decode_step, mappings))
    return df.withColumn(
        "pre_reason", F.coalesce(F.col("reason"), F.col("error"), F.col("validation"))
    )


@dataclass
class IngestPlan:
    """The DataFrames of one ingestion, all lazily defined over the same inputs."""

    normalized: DataFrame
    valid: DataFrame
    outcomes: DataFrame
    labelled: DataFrame
    catalog: DataFrame
    owners: DataFrame


def versioned_captures(captures: DataFrame, mappings=BUILT_IN, documents: bool = False) -> DataFrame:
    """Normalized captures with ``_hash``, their content version, computed once for all that follows.

    ``documents`` adds ``_document``, a digest that is equal when the payloads are.
    """
    # The parsed payload is needed for the version only; what is stored has its text once, beside the body.
    norm = with_native_version(normalized_captures(captures, mappings), canonical_json(F.col("_payload")), documents)
    return with_finished_version(stored(norm.drop("_v", "_payload")))


def plan_ingest(captures: DataFrame, catalog: DataFrame, mappings=BUILT_IN, held: DataFrame | None = None) -> IngestPlan:
    """Plan the ingestion of ``captures`` onto ``catalog`` (the state before).

    ``held`` names the owners of product URLs (product_url, sku) when they are not
    the catalog's rows, as when earlier captures of the same run claimed URLs.
    """
    return plan_versioned(versioned_captures(captures, mappings), catalog, held)


def plan_versioned(norm: DataFrame, catalog: DataFrame, held: DataFrame | None = None) -> IngestPlan:
    """``plan_ingest`` for captures that have their content versions already.

    Owners and changes are found on narrow rows; the captures themselves, with their
    bodies, are shuffled once, when they are joined with what was decided.
    """
    successful = norm.filter(F.col("pre_reason").isNull())
    claims = successful.select("seq", "sku", "product_url", "_hash")
    owners = url_owners(claims, catalog if held is None else held)
    valid = with_url_conflicts(claims, owners)
    conflict = F.col("owner_sku") != F.col("sku")
    versions = catalog_versions(catalog).select("sku", F.col("_hash").alias("_stored_hash"))
    actions = label_changes(valid.filter(~conflict), versions)
    conflicts = valid.filter(conflict).select(F.col("seq").alias("_seq"), F.lit(None).cast("string").alias("action"))
    decided = actions.select(F.col("seq").alias("_seq"), "action").unionByName(conflicts)
    settled = successful.join(decided, F.col("seq").eqNullSafe(F.col("_seq"))).drop("_seq")
    labelled = settled.filter(F.col("action").isNotNull())

    keep = CAPTURE_COLUMNS[:-1] + ["block_type"] + CATALOG_FIELDS
    failed_early = norm.filter(F.col("pre_reason").isNotNull()).select(
        *keep, F.col("pre_reason").alias("reason"), F.lit(None).cast("string").alias("_hash"),
        F.lit(None).cast("string").alias("action"),
    )
    reason = F.when(F.col("action").isNull(), F.lit(URL_CONFLICT))
    outcomes = failed_early.unionByName(settled.select(*keep, reason.alias("reason"), "_hash", "action"))
    merged = merge_catalog(labelled, catalog)
    return IngestPlan(normalized=norm, valid=valid, outcomes=outcomes, labelled=labelled, catalog=merged, owners=owners)


def dead_letter_rows(outcomes: DataFrame) -> DataFrame:
    """One row per failed capture: namespace, seq, url, failed_at, reason, body."""
    return outcomes.filter(F.col("reason").isNotNull()).select(
        "namespace", "seq", "url", F.col("fetched_at").alias("failed_at"), "reason", "body"
    )


def attempt_rows(outcomes: DataFrame) -> DataFrame:
    """One attempt row per capture, with its status, reason and (for successes) action."""
    return outcomes.select(
        "namespace", "run_id", "seq", F.col("fetched_at").alias("ts"), "url", "proxy_id",
        F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("sku")).alias("sku"),
        F.when(F.col("reason").isNull(), F.col("product_name")).alias("product_name"),
        F.when(F.col("reason").isNull(), F.col("source_site")).alias("source_site"),
        "action",
    )
