"""State kept for each key of a stream: queue states of URLs and health of proxies.

Events of a key are applied in order whatever micro-batches they arrive in. The
state remembers the last event read, so a repeated delivery changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.frontier import DEAD, DONE, ENQUEUED, LEASED, PENDING, PROCESSING, REQUEUED, clean_urls
from ..operators.proxies import COOLDOWN_SECONDS, DIRECT, ProxyState, event_kinds

# What an event makes of a URL in a state; any other event is ignored.
MOVES = {
    (None, ENQUEUED): PENDING, (PENDING, LEASED): PROCESSING, (PROCESSING, DONE): DONE, (PROCESSING, DEAD): DEAD,
    (PROCESSING, REQUEUED): PENDING,
}

URL_CHANGES = "namespace string, url string, was string, now string, batch_id bigint, seq bigint"
_URL_COLUMNS = [c.split()[0] for c in URL_CHANGES.split(", ")]
URL_STATE = "state string, batch_id bigint, seq bigint"


def _follow_url(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    was, *last = state.get if state.exists else (None, -1, -1)
    now, last, first = was, tuple(last), None
    # Most URLs have a few events only, so plain lists cost much less than selecting from small DataFrames.
    for batch_id, seq, event in sorted(row for part in parts for row in zip(*[part[c].tolist() for c in ("batch_id", "seq", "event")])):
        if (batch_id, seq) <= last:
            continue
        last = (batch_id, seq)
        moved = MOVES.get((now, event))
        if now is None and moved:
            first = last
        now = moved or now
    state.update((now, *last))
    if now != was:
        yield pd.DataFrame(np.array([[*key, was, now, *(first or (None, None))]], object), columns=_URL_COLUMNS)


def url_changes(events: DataFrame) -> DataFrame:
    """For each micro-batch, the URLs whose queue state changed: before (null: never seen) and after.

    batch_id and seq name the event that admitted the URL, in the one micro-batch where that happens.
    """
    keyed = clean_urls(events).select("namespace", "url", "batch_id", "seq", "event")
    return keyed.groupBy("namespace", "url").applyInPandasWithState(_follow_url, URL_CHANGES, URL_STATE, "update", GroupStateTimeout.NoTimeout)


PROXY_VALUES = "health int, successes bigint, failures bigint, until bigint, cooldowns bigint, seq bigint, latest bigint"
PROXY_CHANGES = f"proxy_id string, {PROXY_VALUES}"
_PROXY_COLUMNS = [c.split()[0] for c in PROXY_CHANGES.split(", ")]


def _follow_proxy(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    proxy, last, latest = ProxyState(COOLDOWN_SECONDS * 1_000_000), -1, None
    if state.exists:
        proxy.health, proxy.successes, proxy.failures, proxy.until, proxy.cooldowns, last, latest = state.get
    for seq, at, kinds in sorted(row for part in parts for row in part[["seq", "at", "kinds"]].itertuples(index=False, name=None)):
        if seq <= last:
            continue
        last, latest = seq, at if latest is None else max(latest, at)
        for kind in kinds:
            proxy.apply(at, kind == "+", [])
    values = (proxy.health, proxy.successes, proxy.failures, proxy.until, proxy.cooldowns, last, latest)
    state.update(values)
    yield pd.DataFrame([(*key, *values)], columns=_PROXY_COLUMNS).astype({"until": "Int64", "latest": "Int64"})


def proxy_changes(attempts: DataFrame) -> DataFrame:
    """For each micro-batch, the state of every proxy with new attempts; times in microseconds.

    Attempts without a scored proxy are kept under DIRECT, for the time they happened only.
    """
    scored = F.coalesce(F.col("proxy_id"), F.lit(DIRECT))
    kinds = F.when(scored == DIRECT, F.lit("")).otherwise(F.array_join(F.transform(event_kinds(), lambda ok: F.when(ok, "+").otherwise("-")), ""))
    keyed = attempts.select(scored.alias("proxy_id"), "seq", F.unix_micros("ts").alias("at"), kinds.alias("kinds"))
    return keyed.groupBy("proxy_id").applyInPandasWithState(_follow_proxy, PROXY_CHANGES, PROXY_VALUES, "update", GroupStateTimeout.NoTimeout)
