"""The URL frontier as an append-only event log.

Queue state is never stored; it is replayed from ``frontier_log`` events
(enqueued, leased, done, dead, requeued) ordered by ``(batch_id, seq)`` per
namespace and URL.  The replay rule: the first enqueued admits a URL as
pending; leased moves pending to processing; done and dead end processing;
requeued returns processing to pending; any event that does not fit is ignored.

Because a repeated leased (while processing) or requeued (while pending) is
ignored, the state before a terminal event is simply given by the last leased
or requeued event; a done or dead applies only when that was a leased.  This
turns the replay into window functions over each URL's events, with no
per-URL Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .ranges import numbered

ENQUEUED, LEASED, DONE, DEAD, REQUEUED = "enqueued", "leased", "done", "dead", "requeued"
PENDING, PROCESSING = "pending", "processing"
STATES = (PENDING, PROCESSING, DONE, DEAD)


def clean_urls(events: DataFrame) -> DataFrame:
    """Strip white space from URLs and drop rows whose URL is null or blank."""
    return events.withColumn("url", strip_ws(F.col("url"))).filter(
        F.col("url").isNotNull() & (F.col("url") != "")
    )


def clean_submissions(events: DataFrame) -> DataFrame:
    """Enqueued rows (once per seq) with cleaned URLs."""
    return clean_urls(events.filter(F.col("event") == ENQUEUED))


def enqueue_unseen(events: DataFrame) -> DataFrame:
    """The admitting row of every (namespace, url): its first enqueued row in (batch_id, seq) order."""
    first = clean_submissions(events).groupBy("namespace", "url").agg(
        F.min(F.struct("batch_id", "seq")).alias("_first")
    )
    return first.select("namespace", "url", "_first.batch_id", "_first.seq")


def applied_events(events: DataFrame) -> DataFrame:
    """The events that changed a URL's state, from the one that admitted it on; URLs are cleaned."""
    ev = clean_urls(events)
    key = ["namespace", "url"]
    order = Window.partitionBy(*key).orderBy("batch_id", "seq")
    admit = F.min(F.when(F.col("event") == ENQUEUED, F.struct("batch_id", "seq"))).over(Window.partitionBy(*key))
    ev = ev.withColumn("_admit", admit).filter(F.col("_admit").isNotNull())
    ev = ev.filter(F.struct("batch_id", "seq") >= F.col("_admit"))
    lr = F.when(F.col("event").isin(LEASED, REQUEUED), F.col("event"))
    ev = ev.withColumn(
        "_prev_lr", F.last(lr, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    )
    terminal = F.col("event").isin(DONE, DEAD) & (F.col("_prev_lr") == LEASED)
    ev = ev.withColumn(
        "_term", F.min(F.when(terminal, F.struct("batch_id", "seq"))).over(Window.partitionBy(*key))
    )
    live = ev.filter(F.col("_term").isNull() | (F.struct("batch_id", "seq") <= F.col("_term")))
    applied = (
        (F.struct("batch_id", "seq") == F.col("_admit"))
        | (F.col("event").isin(DONE, DEAD) & (F.struct("batch_id", "seq") == F.col("_term")))
        | ((F.col("event") == LEASED) & F.coalesce(F.col("_prev_lr") != LEASED, F.lit(True)))
        | ((F.col("event") == REQUEUED) & (F.col("_prev_lr") == LEASED))
    )
    return live.filter(applied).select(*events.columns)


def frontier_state(events: DataFrame) -> DataFrame:
    """Current state of every admitted URL and the (batch_id, seq) of its last applied event."""
    last = applied_events(events).groupBy("namespace", "url").agg(
        F.max_by(F.struct("event", "batch_id", "seq"), F.struct("batch_id", "seq")).alias("_last")
    )
    state = (
        F.when(F.col("_last.event").isin(DONE, DEAD), F.col("_last.event"))
        .when(F.col("_last.event") == LEASED, F.lit(PROCESSING))
        .otherwise(F.lit(PENDING))
    )
    return last.select(
        "namespace", "url", state.alias("state"), F.col("_last.batch_id").alias("batch_id"),
        F.col("_last.seq").alias("seq"), F.col("_last.event").alias("last_event"),
    )


def compact(events: DataFrame) -> DataFrame:
    """The few events per URL that a replay needs: the admitting one, the last lease and the last applied one.

    A URL that was never admitted keeps its first event, so that it still counts as
    seen. Everything else goes. Replaying the result gives the same states and the
    same queue order, and compacting it again changes nothing.
    """
    place = F.struct("batch_id", "seq", "event")
    key = ["namespace", "url"]
    needed = applied_events(events).groupBy(*key).agg(
        F.min(place).alias("admitted"), F.max(F.when(F.col("event") == LEASED, place)).alias("leased"), F.max(place).alias("last")
    ).select(*key, F.array_distinct(F.array_compact(F.array("admitted", "leased", "last"))).alias("kept"))
    unknown = clean_urls(events).groupBy(*key).agg(F.min(place).alias("first"), F.count_if(F.col("event") == ENQUEUED).alias("enqueued"))
    unknown = unknown.filter("enqueued = 0").select(*key, F.array("first").alias("kept"))
    return needed.unionByName(unknown).select("*", F.explode("kept").alias("e")).select("e.seq", "e.batch_id", *key, "e.event")


def queue_metrics(states: DataFrame) -> DataFrame:
    """Pending, processing, dead, seen and done URLs per namespace."""
    return states.groupBy("namespace").agg(
        F.count_if(F.col("state") == PENDING).alias("pending"),
        F.count_if(F.col("state") == PROCESSING).alias("processing"),
        F.count_if(F.col("state") == DEAD).alias("dlq"),
        F.count("*").alias("seen"),
        F.count_if(F.col("state") == DONE).alias("done"),
    )


def pop_keys() -> list:
    """Sort keys that put a namespace's pending URLs in the order they are taken.

    The queue is last in, first out: URLs pending since admission pop newest
    first; recovered (requeued) URLs were pushed to the other end and pop after
    all of them, oldest recovery first.
    """
    requeued = F.col("last_event") == REQUEUED
    sign = F.when(requeued, 1).otherwise(-1)
    return [requeued.asc(), (sign * F.col("batch_id")).asc(), (sign * F.col("seq")).asc()]


def pop_order(states: DataFrame) -> DataFrame:
    """Pending URLs with their pop position per namespace."""
    pending = states.filter(F.col("state") == PENDING)
    return pending.withColumn("position", F.row_number().over(Window.partitionBy("namespace").orderBy(*pop_keys())))


def next_batch(states: DataFrame, n: int = 100) -> DataFrame:
    """The next ``n`` pending URLs per namespace in pop order."""
    if n <= 0:
        return pop_order(states).limit(0).select("namespace", "position", "url")
    return pop_order(states).filter(F.col("position") <= n).select("namespace", "position", "url")


def next_ids(events: DataFrame) -> tuple:
    """The batch_id of the next batch of events, and the last seq before it."""
    last_batch = events.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).scalar()
    return last_batch + 1, events.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()


def append_events(rows: DataFrame, events: DataFrame, order_cols: list, event) -> DataFrame:
    """New frontier events as one appended batch.

    batch_id is one more than the largest in the log; seq continues from the
    largest seq in the log, numbered in ``order_cols`` order.
    """
    named = rows.withColumn("_event", F.lit(event) if isinstance(event, str) else event)
    batch_id, seq = next_ids(events)
    return numbered(named, order_cols, "_rank").select(
        "namespace", "url", batch_id.alias("batch_id"), (seq + F.col("_rank")).alias("seq"), F.col("_event").alias("event"),
    )


def recover_inflight(states: DataFrame, events: DataFrame, limit: int | None = None) -> DataFrame:
    """Requeued events returning leased-but-unsettled URLs to pending, oldest lease first."""
    processing = states.filter(F.col("state") == PROCESSING)
    if limit is not None:
        w = Window.partitionBy("namespace").orderBy("batch_id", "seq")
        processing = processing.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit)
    return append_events(processing, events, ["namespace", "batch_id", "seq"], REQUEUED)


def namespace_of(name_col) -> F.Column:
    """Queue namespace of a run: name stripped, each remaining space replaced by '_'."""
    return F.replace(strip_ws(name_col), F.lit(" "), F.lit("_"))
