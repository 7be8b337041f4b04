"""Named frontier queries: queue state replayed from the event log, and the events jobs append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frontier as Fr
from ..session import prepare
from ..sources.tables import read_log, read_table
from .ingest import plan_ingest
from .publish import append_frontier, new_ledger


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_log(spark, data_dir, "frontier_log")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fr.frontier_state(_events(spark, data_dir))


def clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueued submissions with URLs stripped; null or blank ones dropped."""
    return Fr.clean_submissions(_events(spark, data_dir)).select("seq", "namespace", "batch_id", "url")


def enqueue_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admitting submission of every (namespace, url)."""
    return Fr.enqueue_unseen(_events(spark, data_dir))


def frontier_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current queue state of every admitted URL."""
    return states(spark, data_dir).drop("last_event")


def queue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending, processing, dead, seen and done URLs per namespace."""
    return Fr.queue_metrics(states(spark, data_dir))


def compact_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frontier log cut to the events that queue states and pop order need, written as a new table.

    Both logs are replayed; a difference between their states stops the job.
    """
    events = _events(spark, data_dir)
    compacted = append_frontier(new_ledger(spark, "compact"), "compact", Fr.compact(events))
    whole, kept = Fr.frontier_state(events), Fr.frontier_state(compacted)
    if not whole.subtract(kept).isEmpty() or not kept.subtract(whole).isEmpty():
        raise RuntimeError("the compacted frontier log replays to other states than the whole one")
    return compacted


def next_batch(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The next N pending URLs per namespace in pop order."""
    return Fr.next_batch(states(spark, data_dir), n)


def recover_inflight(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Requeued events for every leased but unsettled URL, oldest lease first, as appended to the log."""
    events = _events(spark, data_dir)
    return append_frontier(new_ledger(spark, "recover"), "recover", Fr.recover_inflight(Fr.frontier_state(events), events, limit))


def latest_capture(captures: DataFrame) -> DataFrame:
    """The highest-seq capture of every (namespace, url)."""
    return captures.groupBy("namespace", "url").agg(
        F.max_by(F.struct("seq", "fetched_at", "status_code"), "seq").alias("_c")
    )


def attach_responses(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Each URL of the next batch with its last captured response, if any."""
    selected = next_batch(spark, data_dir, n)
    captures = read_table(spark, data_dir, "api_responses").join(
        selected.select("namespace", "url"), ["namespace", "url"], "left_semi"
    )
    latest = latest_capture(captures)
    return selected.join(latest, ["namespace", "url"], "left").select(
        "namespace", "position", "url", F.col("_c.seq").alias("capture_seq"),
        F.col("_c.fetched_at").alias("fetched_at"), F.col("_c.status_code").alias("status_code"),
    )


def settle_events(st: DataFrame, events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """done or dead events for processing URLs, decided by their latest capture's outcome."""
    processing = st.filter(F.col("state") == Fr.PROCESSING).select("namespace", "url")
    last = outcomes.join(processing, ["namespace", "url"], "left_semi").groupBy("namespace", "url").agg(
        F.max_by(F.col("reason").isNull(), "seq").alias("_ok")
    )
    settled = processing.join(last, ["namespace", "url"])
    event = F.when(F.col("_ok"), F.lit(Fr.DONE)).otherwise(F.lit(Fr.DEAD))
    return Fr.append_events(settled.withColumn("_event", event), events, ["namespace", "url"], F.col("_event"))


def settle_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """done and dead events settling every leased URL that has a captured outcome, as appended to the log."""
    events = _events(spark, data_dir)
    plan = plan_ingest(read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "product_catalog"))
    return append_frontier(new_ledger(spark, "settle"), "settle", settle_events(Fr.frontier_state(events), events, plan.outcomes))


def seed_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured run: its namespace, pending URLs after recovery, and whether it must seed."""
    runs = read_table(spark, data_dir, "run_configs")
    metrics = Fr.queue_metrics(states(spark, data_dir))
    runs = runs.withColumn("namespace", Fr.namespace_of(F.col("namespace_name")))
    joined = runs.join(metrics, "namespace", "left")
    pending = (F.coalesce("pending", F.lit(0)) + F.coalesce("processing", F.lit(0))).cast("bigint")
    should = F.col("seed_enabled") & (~F.col("seed_only_if_empty") | (pending == 0))
    return joined.select("run_id", "namespace", pending.alias("pending"), should.alias("should_seed"))


def approx_distinct_urls(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per namespace: submitted rows and a HyperLogLog estimate of distinct cleaned URLs."""
    subs = Fr.clean_submissions(_events(spark, data_dir))
    return subs.groupBy("namespace").agg(
        F.count("*").alias("exact_rows"), F.approx_count_distinct("url", rsd).alias("approx_distinct_urls")
    )
