"""Streaming versions of the crawl jobs.

Every job reads its table as a file stream (files or folders named ``<table>*.parquet``,
declared schema), keeps its progress and state in a checkpoint and publishes the
results of each micro-batch to a ledger.  A micro-batch that is repeated after a stop
replaces its own results and builds on those of the batches before it, so restarts
never count anything twice.

Counts, windows, queue states and proxy health are kept in Spark's state store;
ingestion keeps the catalog and the owners of product URLs in its published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import frontier as Fr
from ..operators import runs as R
from ..operators.proxies import DIRECT, HEALTH_SCHEMA, RESET_HEALTH, START_HEALTH
from ..operators.responses import classify_blocks
from ..plans.ingest import plan_ingest
from ..plans.ingestion import site_counts
from ..plans.publish import CATALOG, DEAD_LETTERS, OUTCOMES, ingested_tables, published_attempts, published_catalog
from ..session import prepare, scratch_path
from ..sources.ledger import Ledger
from ..sources.tables import PRODUCT_CATALOG, SCHEMAS, read_table
from .keyed import proxy_changes, url_changes

RESULT = "result"
OWNERS = "url_owners"
OWNER_ROWS = T.StructType([T.StructField("product_url", T.StringType()), T.StructField("sku", T.StringType())])


def stream_of(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a stream, oldest files first: each ``<name>*.parquet`` is a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def _run(rows: DataFrame, sink, checkpoint: str) -> None:
    """Process all that has arrived; ``sink(batch, unit)`` publishes the updates of each micro-batch."""
    query = rows.writeStream.outputMode("update").foreachBatch(lambda batch, number: sink(batch, f"batch-{number}"))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _keep_current(rows: DataFrame, ledger: Ledger, keys: list[str], checkpoint: str) -> DataFrame:
    """Run a stream whose updates replace earlier rows of the same keys; return the rows as they stand."""
    def merge(batch: DataFrame, unit: str) -> None:
        earlier = ledger.latest(RESULT, rows.schema, before=unit)
        if earlier is not None:
            batch = earlier.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        ledger.publish(unit, {RESULT: batch})

    _run(rows, merge, checkpoint)
    current = ledger.latest(RESULT, rows.schema)
    return ledger.table(RESULT, rows.schema) if current is None else current


def run_stats_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Per-run counters kept current from the attempt stream; re-delivered seqs count once."""
    prepare(spark)
    attempts = stream_of(spark, data_dir, "attempt_log").dropDuplicates(["seq"])
    return _keep_current(R.run_stats(attempts), Ledger(spark, out_dir), ["run_id"], checkpoint)


def dedupe_urls_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Each submitted (namespace, url) emitted once, at its first enqueued row; the seen set never expires."""
    prepare(spark)
    ledger = Ledger(spark, out_dir)
    changes = url_changes(stream_of(spark, data_dir, "frontier_log", files_per_batch))
    columns = ["namespace", "url", "batch_id", "seq"]
    _run(changes, lambda batch, unit: ledger.publish(unit, {RESULT: batch.filter("was is null").select(columns)}), checkpoint)
    return ledger.table(RESULT, T.StructType([changes.schema[c] for c in columns]))


def queue_metrics_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Pending, processing, dead, seen and done URLs per namespace, updated by the URLs that change state."""
    prepare(spark)
    ledger = Ledger(spark, out_dir)
    changes = url_changes(stream_of(spark, data_dir, "frontier_log", files_per_batch))
    states = {"pending": Fr.PENDING, "processing": Fr.PROCESSING, "dlq": Fr.DEAD, "seen": None, "done": Fr.DONE}
    schema = T.StructType([T.StructField("namespace", T.StringType()), *[T.StructField(c, T.LongType()) for c in states]])

    def inside(column: str, state: str | None) -> F.Column:
        return F.count_if(F.col(column).isNotNull() if state is None else F.col(column) == state)

    def add(batch: DataFrame, unit: str) -> None:
        counts = batch.groupBy("namespace").agg(*[(inside("now", s) - inside("was", s)).alias(c) for c, s in states.items()])
        earlier = ledger.latest(RESULT, schema, before=unit)
        if earlier is not None:
            counts = earlier.unionByName(counts).groupBy("namespace").agg(*[F.sum(c).alias(c) for c in states])
        ledger.publish(unit, {RESULT: counts})

    _run(changes, add, checkpoint)
    current = ledger.latest(RESULT, schema)
    return ledger.table(RESULT, schema) if current is None else current


def proxy_health_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Health, counts and cooldown of every configured proxy as of the latest attempt."""
    prepare(spark)
    changes = proxy_changes(stream_of(spark, data_dir, "attempt_log", files_per_batch))
    current = _keep_current(changes, Ledger(spark, out_dir), ["proxy_id"], checkpoint)
    over = F.col("until") < current.agg(F.max("latest")).scalar()
    until = F.when(over, None).otherwise(F.col("until"))
    pool = read_table(spark, data_dir, "proxy_pool").filter(F.col("proxy_id") != DIRECT).select("proxy_id")
    return pool.join(current, "proxy_id", "left").select(
        "proxy_id", F.when(over, RESET_HEALTH).otherwise(F.coalesce("health", F.lit(START_HEALTH))).cast("int").alias("health"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("successes", "failures")],
        until.isNotNull().alias("cooling"), F.timestamp_micros(until).alias("cooldown_until"), F.coalesce("cooldowns", F.lit(0)).alias("cooldowns"),
    ).select(HEALTH_SCHEMA.fieldNames())


def block_counts_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                        lateness: str = "12 hours") -> DataFrame:
    """Responses per UTC minute and block type, with a watermark on fetch time."""
    prepare(spark)
    caps = stream_of(spark, data_dir, "api_responses").withWatermark("fetched_at", lateness)
    caps = caps.dropDuplicates(["seq", "fetched_at"])
    counts = classify_blocks(caps).groupBy(F.window("fetched_at", "1 minute").alias("w"), "block_type").agg(
        F.count("*").alias("responses")
    ).select(F.col("w.start").alias("minute"), "block_type", "responses")
    return _keep_current(counts, Ledger(spark, out_dir), ["minute", "block_type"], checkpoint)


def failure_signal_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                          lateness: str = "6 hours") -> DataFrame:
    """Sliding 60 s failure rate every 10 s per run, with the concurrency signal."""
    prepare(spark)
    attempts = stream_of(spark, data_dir, "attempt_log").withWatermark("ts", lateness)
    events = R.outcome_events(attempts.dropDuplicates(["seq", "ts"]))
    grouped = events.groupBy(
        "run_id", F.window("ts", f"{R.WINDOW_SECONDS} seconds", f"{R.SLIDE_SECONDS} seconds").alias("w")
    ).agg(F.count("*").alias("events"), F.count_if(F.col("status") == R.FAILED).alias("failures"))
    shaped = grouped.select("run_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            "events", "failures")
    current = _keep_current(shaped, Ledger(spark, out_dir), ["run_id", "window_start"], checkpoint)
    rate = F.col("failures") * 100.0 / F.col("events")
    return current.select(
        "run_id", "window_start", "window_end", "events", "failures", rate.alias("failure_rate"),
        R.signal(rate).alias("signal"),
    )


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Continuous hash-gated ingestion: each micro-batch is one upsert onto the previous catalog snapshot.

    Publishes the complete catalog, dead letters, attempts and newly claimed product
    URLs of each micro-batch together.  A URL belongs to the stored row that held it
    before the stream began, else to the first valid capture that claimed it in any
    batch.  A seq that has an attempt already is a re-delivery and is skipped; late
    rows are applied.
    """
    prepare(spark)
    base = read_table(spark, data_dir, "product_catalog")
    ledger = Ledger(spark, out_dir)

    def upsert(batch: DataFrame, unit: str) -> None:
        batch = batch.join(published_attempts(ledger, before=unit).select("seq"), "seq", "left_anti")
        catalog = ledger.latest(CATALOG, PRODUCT_CATALOG, before=unit)
        catalog = base if catalog is None else catalog
        held = base.select("product_url", "sku").unionByName(ledger.table(OWNERS, OWNER_ROWS, before=unit))
        plan = plan_ingest(batch, catalog, held=held)
        claimed = plan.owners.filter("new_owner").select("product_url", F.col("owner_sku").alias("sku"))
        ledger.publish(unit, {OUTCOMES: plan.outcomes})
        decided = ledger.table(OUTCOMES, plan.outcomes.schema, unit)
        ledger.publish(unit, {OWNERS: claimed, **ingested_tables(decided, catalog)}, {DEAD_LETTERS: "namespace"})

    _run(stream_of(spark, data_dir, "api_responses", files_per_batch), upsert, checkpoint)
    return published_catalog(ledger, base)


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counters maintained from the attempt stream (fresh checkpoint each call)."""
    return run_stats_stream(spark, data_dir, *_fresh(spark, "stream_run_stats"))


def stream_dedupe_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """First submission of every (namespace, url) from the frontier stream."""
    return dedupe_urls_stream(spark, data_dir, *_fresh(spark, "stream_dedupe_urls"))


def stream_queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue counts per namespace kept current from the frontier stream."""
    return queue_metrics_stream(spark, data_dir, *_fresh(spark, "stream_queue_metrics"))


def stream_proxy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health and cooldown of every proxy kept current from the attempt stream."""
    return proxy_health_stream(spark, data_dir, *_fresh(spark, "stream_proxy_health"))


def stream_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute block-type counts from the capture stream."""
    return block_counts_stream(spark, data_dir, *_fresh(spark, "stream_block_counts"))


def stream_failure_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding failure rates and signals from the attempt stream."""
    return failure_signal_stream(spark, data_dir, *_fresh(spark, "stream_failure_signal"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after streaming every capture through hash-gated upserts."""
    return ingest_stream(spark, data_dir, *_fresh(spark, "stream_ingest"))


def stream_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products per site, kept in step with the streamed catalog snapshot."""
    return site_counts(ingest_stream(spark, data_dir, *_fresh(spark, "stream_catalog_counts")))
