"""Proxy accounting: success rates, replayed health and cooldowns, ranking, block mix.

Proxy events come from worker attempts by failure reason, not by status: an
invalid JSON body means the proxy delivered (a success) and the item then
failed (a failure); mapping and validation failures are proxy successes.

Health is order dependent (clamped at 0 and 100, reset to 50 when a cooldown
ends), so it is replayed per proxy in seq order.  The replay streams: rows are
hash-partitioned by proxy, sorted within partitions and folded batch by batch
in ``mapInPandas`` keeping five scalars per proxy, never a whole history.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIRECT = "direct://"
START_HEALTH = 100
SUCCESS_GAIN = 1
FAILURE_LOSS = 10
COOLDOWN_BELOW = 50
RESET_HEALTH = 50
COOLDOWN_SECONDS = 300

# Failure reasons after which the proxy still delivered a response.
DELIVERED_REASONS = ("empty_payload", "normalize_error", "missing_sku", "bad_type", "url_conflict")


def event_kinds() -> F.Column:
    """The proxy events of an attempt in order: true for a success, false for a failure."""
    s, r = F.col("status"), F.col("reason")
    return (
        F.when(s == "success", F.array(F.lit(True)))
        .when((s == "failed") & (r == "no_proxy"), F.array().cast("array<boolean>"))
        .when((s == "failed") & (r == "invalid_json"), F.array(F.lit(True), F.lit(False)))
        .when((s == "failed") & r.isin(*DELIVERED_REASONS), F.array(F.lit(True)))
        .when(s == "failed", F.array(F.lit(False)))
        .otherwise(F.array().cast("array<boolean>"))
    )


def proxy_events(attempts: DataFrame) -> DataFrame:
    """One row per proxy event: proxy_id, seq, ts, ok (true success, false failure), sub (order within seq)."""
    scored = attempts.filter(F.col("proxy_id").isNotNull() & (F.col("proxy_id") != DIRECT))
    return scored.select("proxy_id", "seq", "ts", F.posexplode(event_kinds()).alias("sub", "ok"))


def success_rate(pool: DataFrame, events: DataFrame) -> DataFrame:
    """Per configured proxy (direct excluded): successes, failures and success percent, 100 when unused."""
    counts = events.groupBy("proxy_id").agg(
        F.count_if(F.col("ok")).alias("successes"), F.count_if(~F.col("ok")).alias("failures")
    )
    out = pool.filter(F.col("proxy_id") != DIRECT).select("proxy_id").join(counts, "proxy_id", "left")
    s, f = F.coalesce("successes", F.lit(0)), F.coalesce("failures", F.lit(0))
    return out.select(
        "proxy_id", s.cast("bigint").alias("successes"), f.cast("bigint").alias("failures"),
        F.coalesce(F.try_divide(s * 100.0, s + f), F.lit(100.0)).alias("success_rate"),
    )


HEALTH_SCHEMA = T.StructType([
    T.StructField("proxy_id", T.StringType()),
    T.StructField("health", T.IntegerType()),
    T.StructField("successes", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("cooling", T.BooleanType()),
    T.StructField("cooldown_until", T.TimestampType()),
    T.StructField("cooldowns", T.LongType()),
])

COOLDOWN_SCHEMA = T.StructType([
    T.StructField("proxy_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("cooldown_until", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("failures_during", T.LongType()),
])


class ProxyState:
    """Health, counters and cooldown of one proxy, advanced one event at a time.

    ``cooldown`` is the length of a cooldown, in the unit of the event times.
    """

    __slots__ = ("health", "successes", "failures", "until", "cooldowns", "open", "cooldown")

    def __init__(self, cooldown=pd.Timedelta(seconds=COOLDOWN_SECONDS)):
        self.cooldown = cooldown
        self.health, self.successes, self.failures = START_HEALTH, 0, 0
        self.until, self.cooldowns = None, 0
        self.open = None  # [started_at, until, failures_during] of the running cooldown

    def expire(self, now, closed: list):
        """End a cooldown whose time is over; health resets to the threshold."""
        if self.until is not None and now > self.until:
            self.until, self.health = None, RESET_HEALTH
            if self.open is not None:
                closed.append((self.open[0], self.open[1], now, self.open[2]))
                self.open = None

    def apply(self, ts, ok: bool, closed: list):
        self.expire(ts, closed)
        if ok:
            self.successes += 1
            self.health = min(100, self.health + SUCCESS_GAIN)
            return
        self.failures += 1
        self.health = max(0, self.health - FAILURE_LOSS)
        if self.open is not None:
            self.open[2] += 1
        if self.health < COOLDOWN_BELOW and self.until is None:
            self.until = ts + self.cooldown
            self.cooldowns += 1
            self.open = [ts, self.until, 0]


def _replay(batches: Iterator[pd.DataFrame], emit: str) -> Iterator[pd.DataFrame]:
    """Fold sorted (proxy_id, seq, sub) events; emit final states or cooldown periods per proxy."""
    current, state, closed = None, None, []

    def finish(pid, st, as_of):
        st.expire(as_of, closed)
        if emit == "health":
            return [(pid, st.health, st.successes, st.failures, st.until is not None, st.until, st.cooldowns)]
        rows = [(pid, a, b, c, d) for a, b, c, d in closed]
        if st.open is not None:
            rows.append((pid, st.open[0], st.open[1], None, st.open[2]))
        return rows

    out_cols = [f.name for f in (HEALTH_SCHEMA if emit == "health" else COOLDOWN_SCHEMA).fields]
    as_of = None
    for pdf in batches:
        rows = []
        for pid, ts, ok, has_event, at in zip(pdf["proxy_id"], pdf["ts"], pdf["ok"], pdf["_has"], pdf["_as_of"]):
            if pid != current:
                if current is not None:
                    rows.extend(finish(current, state, as_of))
                current, state, closed = pid, ProxyState(), []
            as_of = at
            if has_event:
                state.apply(ts, bool(ok), closed)
        if rows:
            yield pd.DataFrame(rows, columns=out_cols)
    if current is not None:
        yield pd.DataFrame(finish(current, state, as_of), columns=out_cols)


def replay(pool: DataFrame, events: DataFrame, as_of: DataFrame, emit: str = "health") -> DataFrame:
    """Replay every configured proxy's events (direct excluded) up to the time in ``as_of``.

    ``as_of`` is a one-row DataFrame with column ``_as_of``.  Each proxy without
    events gets one placeholder row so it is reported with its starting state.
    ``emit`` is ``"health"`` (one row per proxy) or ``"cooldowns"`` (one row per
    cooldown started).
    """
    proxies = pool.filter(F.col("proxy_id") != DIRECT).select("proxy_id")
    ev = events.join(proxies, "proxy_id", "left_semi").select(
        "proxy_id", "seq", "sub", "ts", "ok", F.lit(True).alias("_has")
    )
    idle = proxies.join(events.select("proxy_id").distinct(), "proxy_id", "left_anti").select(
        "proxy_id", F.lit(None).cast("long").alias("seq"), F.lit(0).alias("sub"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("boolean").alias("ok"), F.lit(False).alias("_has"),
    )
    stamp = F.broadcast(as_of.select("_as_of").withColumn("_k", F.lit(1)))
    rows = ev.unionByName(idle).withColumn("_k", F.lit(1)).join(stamp, "_k").drop("_k")
    ordered = rows.repartition("proxy_id").sortWithinPartitions("proxy_id", "seq", "sub")
    schema = HEALTH_SCHEMA if emit == "health" else COOLDOWN_SCHEMA
    return ordered.mapInPandas(lambda it: _replay(it, emit), schema)


def leaderboard(health: DataFrame, pool: DataFrame) -> DataFrame:
    """Available proxies ranked by health (ties by configuration order); the top half is preferred."""
    df = health.join(pool.select("proxy_id", "pool_rank"), "proxy_id", "left")
    available = ~F.col("cooling")
    w = Window.partitionBy(available).orderBy(F.col("health").desc(), F.col("pool_rank").asc(), F.col("proxy_id"))
    n = F.count_if(available).over(Window.partitionBy(F.lit(1)))
    rank = F.when(available, F.row_number().over(w))
    df = df.withColumn("rank", rank.cast("int")).withColumn("_n", n)
    top = available & (F.col("_n") > 0) & (F.col("rank") <= F.greatest(F.lit(1), F.floor(F.col("_n") / 2)))
    return df.select("proxy_id", "health", available.alias("available"), "rank", top.alias("top_tier"))


def block_mix(blocks: DataFrame) -> DataFrame:
    """Responses per proxy and block type with their share of the proxy's responses."""
    g = blocks.groupBy("proxy_id", "block_type").agg(F.count("*").alias("responses"))
    return g.withColumn("share", F.col("responses") / F.sum("responses").over(Window.partitionBy("proxy_id")))
