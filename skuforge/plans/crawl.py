"""A budgeted crawl run over captured responses, from the queue to the catalog.

The run takes pending URLs in queue order, reads their last captured responses,
stops when it has enough successes or attempts, and updates frontier and catalog.
It is a chain of steps, each published as a whole. A run that was stopped goes on
behind its last finished step and never repeats the effects of an earlier one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import frontier as Fr
from ..operators import runs as R
from ..operators.catalog import INSERTED, UPDATED
from ..operators.ranges import numbered, previous, running_max, running_sums
from ..sources.ledger import Ledger, json_lines
from ..sources.tables import once_per_seq, read_log, read_table
from .discovery import api_urls, seed_rows
from .ingest import CAPTURE_COLUMNS, plan_ingest
from .publish import DEAD_LETTERS, FRONTIER, OUTCOMES, append_frontier, frontier_events, ingested_tables, new_ledger, published_attempts, published_catalog

CHECKPOINTS = "checkpoints"
QUEUE_COUNTS = ["pending", "processing", "dlq", "seen", "done"]
CHECKPOINT_ROWS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ("run_id", "queue_namespace", "label")],
    *[T.StructField(c, T.LongType()) for c in ("attempts", "successes", "failures", "empty_polls")],
    *[T.StructField(c, T.DoubleType()) for c in ("elapsed_seconds", "throughput_success_per_sec")],
    *[T.StructField(c, T.LongType()) for c in ("db_count_start", "db_count_current", "db_count_delta")],
    T.StructField("queue", T.StructType([T.StructField(c, T.LongType()) for c in QUEUE_COUNTS])),
    T.StructField("stop_reason", T.StringType()),
])


@dataclass
class CrawlRun:
    """One configured run, its input tables and the ledger it publishes to."""

    spark: SparkSession
    data_dir: str
    ledger: Ledger
    config: Row

    @property
    def namespace(self) -> str:
        return self.config["_namespace"]

    def configs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "run_configs").filter(F.col("run_id") == self.config["run_id"])

    def events(self) -> DataFrame:
        return frontier_events(self.ledger, read_log(self.spark, self.data_dir, "frontier_log"))

    def states(self) -> DataFrame:
        return Fr.frontier_state(self.events().filter(F.col("namespace") == self.namespace))

    def catalog(self) -> DataFrame:
        return published_catalog(self.ledger, read_table(self.spark, self.data_dir, "product_catalog"))

    def unit(self, step: str) -> str:
        return f"{self.config['run_id']}/{step}"

    def outcomes(self) -> DataFrame:
        unit = self.unit("decide")
        path = next(e.path for e in self.ledger.entries() if (e.name, e.unit) == (OUTCOMES, unit))
        return self.spark.read.parquet(path)

    def in_site(self, site) -> F.Column:
        """Whether a catalog row counts for this run: all rows do when the run names no site."""
        wanted = (self.config["site"] or "").strip()
        return F.coalesce(site == wanted, F.lit(False)) if wanted else F.lit(True)


def recover(run: CrawlRun) -> None:
    """Return the URLs that an earlier run leased and never settled to the queue."""
    append_frontier(run.ledger, run.unit("recover"), Fr.recover_inflight(run.states(), run.events()))


def seed(run: CrawlRun) -> None:
    """Fill the queue from the captured sitemaps if the run asks for it."""
    config = run.config
    waiting = run.states().filter(F.col("state").isin(Fr.PENDING, Fr.PROCESSING))
    if config["seed_enabled"] and (not config["seed_only_if_empty"] or waiting.isEmpty()):
        found = api_urls(run.spark, run.data_dir, config["app_version"])
        append_frontier(run.ledger, run.unit("seed"), seed_rows(found, run.events(), run.namespace).drop("root_url"))
    else:
        append_frontier(run.ledger, run.unit("seed"), run.events().limit(0))


def decide(run: CrawlRun) -> None:
    """Decide the outcome of queued URLs in turn, and keep those within the run's budgets.

    A URL without a captured response is passed over and stays pending. An attempt
    takes its place in the queue as its seq.
    """
    captures = once_per_seq(read_table(run.spark, run.data_dir, "api_responses").filter(F.col("namespace") == run.namespace))
    last = captures.groupBy("url").agg(F.max_by(F.struct(*[c for c in CAPTURE_COLUMNS if c != "url"]), "seq").alias("_capture"))
    pending = run.states().filter(F.col("state") == Fr.PENDING).select("url", "batch_id", "seq", "last_event")
    queued = numbered(pending.join(last, "url"), Fr.pop_keys(), "_turn")
    cap = R.budgets(run.configs()).first()["_cap"]
    if cap is not None:
        queued = queued.filter(F.col("_turn") <= cap)
    taken = queued.select(F.col("_turn").alias("seq"), "url", *[f"_capture.{c}" for c in CAPTURE_COLUMNS if c not in ("seq", "url")])
    taken = taken.withColumn("run_id", F.lit(run.config["run_id"]))
    catalog = run.catalog()
    outcomes = plan_ingest(taken, catalog).outcomes
    status = F.when(F.col("reason").isNull(), R.SUCCESS).otherwise(R.FAILED)
    kept = R.kept_attempts(run.configs(), outcomes.withColumn("status", status)).select(outcomes.columns)
    run.ledger.publish(run.unit("decide"), {OUTCOMES: _with_growth(run, kept, catalog)})


def _with_growth(run: CrawlRun, outcomes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add how many catalog rows of the run's site each attempt adds: 1, 0 or, when a product leaves the site, -1."""
    changed = outcomes.filter(F.col("action").isin(INSERTED, UPDATED)).select("sku", "seq", F.struct("source_site").alias("_site"))
    stored = catalog.select("sku", F.struct("source_site").alias("_stored"))
    before = previous(changed, "sku", "_site", "_earlier").join(stored, "sku", "left").withColumn("_old", F.coalesce("_earlier", "_stored"))
    was = F.col("_old").isNotNull() & run.in_site(F.col("_old.source_site"))
    growth = before.select("seq", (run.in_site(F.col("_site.source_site")).cast("long") - was.cast("long")).alias("growth"))
    return outcomes.join(growth, "seq", "left").fillna(0, "growth")


def lease(run: CrawlRun) -> None:
    """Record that the run took its URLs from the queue."""
    append_frontier(run.ledger, run.unit("lease"), Fr.append_events(run.outcomes(), run.events(), ["seq"], Fr.LEASED))


def ingest(run: CrawlRun) -> None:
    """Publish the new catalog, the dead letters and the attempts."""
    run.ledger.publish(run.unit("ingest"), ingested_tables(run.outcomes(), run.catalog()), {DEAD_LETTERS: "namespace"})


def settle(run: CrawlRun) -> None:
    """End the leases: successes are done, failures dead."""
    event = F.when(F.col("reason").isNull(), Fr.DONE).otherwise(Fr.DEAD)
    append_frontier(run.ledger, run.unit("settle"), Fr.append_events(run.outcomes(), run.events(), ["seq"], event))


def report(run: CrawlRun) -> None:
    """Publish the run's checkpoints as one JSON object a line."""
    run.ledger.publish(run.unit("report"), {CHECKPOINTS: json_lines(checkpoints(run))})


STEPS = {"recover": (recover, FRONTIER), "seed": (seed, FRONTIER), "decide": (decide, OUTCOMES), "lease": (lease, FRONTIER),
         "ingest": (ingest, DEAD_LETTERS), "settle": (settle, FRONTIER), "report": (report, CHECKPOINTS)}


def checkpoints(run: CrawlRun) -> DataFrame:
    """The state of run, queue and catalog before the first attempt, after every N attempts and at the end.

    Queue and catalog are counted as they are now; earlier counts follow by taking
    back the attempts that came later. Responses were captured in another order than
    the queue's, so the run's clock is the latest capture it has read.
    """
    attempts = published_attempts(run.ledger).filter(F.col("run_id") == run.config["run_id"])
    attempts = running_max(attempts, "run_id", {"ts": F.col("ts")})
    progress = R.progress_checkpoints(run.configs(), attempts)
    zero = {c: F.lit(0).cast("long") for c in ("attempts", "successes", "failures", "empty_polls")}
    start = run.configs().select("run_id", F.lit("post_seed").alias("label"), *[v.alias(c) for c, v in zero.items()],
                                 F.lit(0.0).alias("elapsed_seconds"), F.lit(0.0).alias("throughput_success_per_sec"),
                                 F.lit(None).cast("string").alias("stop_reason"))
    grown = running_sums(run.outcomes().select("run_id", "seq", "growth"), "run_id", {"db_count_delta": F.col("growth")})
    rows = start.unionByName(progress).join(grown.select(F.col("seq").alias("attempts"), "db_count_delta"), "attempts", "left").fillna(0, "db_count_delta")

    final = progress.filter("label = 'final'").first()
    queue = Fr.queue_metrics(run.states()).first() or dict.fromkeys(QUEUE_COUNTS, 0)
    in_catalog = run.catalog().filter(run.in_site(F.col("source_site"))).count()
    before = in_catalog - (run.outcomes().agg(F.sum("growth")).first()[0] or 0)
    later = {"pending": final["attempts"] - F.col("attempts"), "dlq": F.col("failures") - final["failures"], "done": F.col("successes") - final["successes"]}
    counts = F.struct(*[(F.lit(queue[c]).cast("long") + later.get(c, F.lit(0))).alias(c) for c in QUEUE_COUNTS])
    full = rows.withColumns({
        "queue_namespace": F.lit(run.namespace), "queue": counts, "db_count_start": F.lit(before).cast("long"),
        "db_count_current": F.lit(before) + F.col("db_count_delta"),
    })
    return full.select(CHECKPOINT_ROWS.fieldNames())


def run_crawl(spark: SparkSession, data_dir: str, ledger: Ledger, run_id: str | None = None) -> DataFrame:
    """Do what is left of a configured run (default: the one that started first) and return its checkpoints."""
    configs = read_table(spark, data_dir, "run_configs").withColumn("_namespace", Fr.namespace_of(F.col("namespace_name")))
    if run_id is not None:
        configs = configs.filter(F.col("run_id") == run_id)
    config = configs.orderBy("started_at", "run_id").first()
    if config is None:
        return spark.createDataFrame([], CHECKPOINT_ROWS)
    run = CrawlRun(spark, data_dir, ledger, config)
    for name, (step, table) in STEPS.items():
        if not ledger.has(table, run.unit(name)):
            step(run)
    return ledger.lines(CHECKPOINTS).select(F.from_json("value", CHECKPOINT_ROWS).alias("c")).select("c.*").filter(F.col("run_id") == config["run_id"])


def bounded_run(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Checkpoints of one budgeted run over the captured responses, with its stop reason in the last."""
    return run_crawl(spark, data_dir, new_ledger(spark, "bounded-run"), run_id)
