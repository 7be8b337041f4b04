import datetime as dt

from pyspark.sql import functions as F

from skuforge.operators import proxies as P
from skuforge.sources.tables import once_per_seq, read_table

DELIVERED = ("empty_payload", "normalize_error", "missing_sku", "bad_type", "url_conflict")


def _budget(cfg, rows):
    """Brute-force runner loop over one run's rows in seq order."""
    target = 1000 if cfg.target_successes is None else cfg.target_successes
    cap = max(2 * target, 1000) if cfg.max_attempts is None else cfg.max_attempts
    att = suc = fail = emp = kept = 0
    last = None
    for r in sorted(rows, key=lambda r: r.seq):
        if target > 0 and suc >= target:
            return (kept, last, att, suc, fail, emp, "target_successes_reached")
        if cap > 0 and att >= cap:
            return (kept, last, att, suc, fail, emp, "max_attempts_reached")
        kept, last = kept + 1, r.seq
        if r.status == "empty":
            return (kept, last, att, suc, fail, emp + 1, "queue_empty")
        att += 1
        suc += r.status == "success"
        fail += r.status == "failed"
    if target > 0 and suc >= target:
        return (kept, last, att, suc, fail, emp, "target_successes_reached")
    if cap > 0 and att >= cap:
        return (kept, last, att, suc, fail, emp, "max_attempts_reached")
    return (kept, last, att, suc, fail, emp, "queue_empty")


def _health(events, as_of):
    """Brute-force proxy manager: one event at a time."""
    out = {}
    for pid in sorted({e[0] for e in events}):
        h, s, f, until, n = 100, 0, 0, None, 0
        for _, seq, sub, ts, ok in sorted(e for e in events if e[0] == pid):
            if until is not None and ts > until:
                until, h = None, 50
            if ok:
                s, h = s + 1, min(100, h + 1)
            else:
                f, h = f + 1, max(0, h - 10)
                if h < 50 and until is None:
                    until, n = ts + dt.timedelta(seconds=300), n + 1
        if until is not None and as_of > until:
            until, h = None, 50
        out[pid] = (h, s, f, until is not None, until, n)
    return out


def test_proxy_health_matches_event_replay(spark, data_root):
    d = f"{data_root}/sf0.001"
    attempts = once_per_seq(read_table(spark, d, "attempt_log"))
    pool = read_table(spark, d, "proxy_pool")
    events = P.proxy_events(attempts)
    as_of = attempts.agg(F.max("ts").alias("_as_of"))
    ev = [(r.proxy_id, r.seq, r.sub, r.ts, r.ok) for r in events.collect()]
    want = _health(ev, as_of.collect()[0][0])
    got = {r.proxy_id: (r.health, r.successes, r.failures, r.cooling, r.cooldown_until, r.cooldowns)
           for r in P.replay(pool, events, as_of).collect()}
    for pid, row in got.items():
        assert row == want.get(pid, (100, 0, 0, False, None, 0)), pid


def test_cooldown_boundaries(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = [(i + 1, "ns", "r", t0 + dt.timedelta(seconds=i), "u", "px-1", "failed", "transport") for i in range(6)]
    rows.append((7, "ns", "r", t0 + dt.timedelta(seconds=305), "u", "px-1", "success", None))
    rows.append((8, "ns", "r", t0 + dt.timedelta(seconds=306), "u", "px-1", "success", None))
    attempts = spark.createDataFrame(rows, "seq bigint, namespace string, run_id string, ts timestamp, url string, "
                                           "proxy_id string, status string, reason string")
    pool = spark.createDataFrame([("px-1", "http://p.example:1", 1, t0)], "proxy_id string, proxy_url string, "
                                                                        "pool_rank int, added_at timestamp")
    as_of = attempts.agg(F.max("ts").alias("_as_of"))
    health = P.replay(pool, P.proxy_events(attempts), as_of).collect()[0]
    # Six failures from 100 leave 40 and start a cooldown at the sixth (t0+5s, until t0+305s);
    # the event at exactly t0+305s does not end it, the one at t0+306s does (reset to 50, +1).
    assert (health.health, health.cooling, health.cooldowns) == (51, False, 1)
    periods = P.replay(pool, P.proxy_events(attempts), as_of, "cooldowns").collect()
    assert [(p.started_at, p.ended_at, p.failures_during) for p in periods] == [
        (t0 + dt.timedelta(seconds=5), t0 + dt.timedelta(seconds=306), 0)
    ]
