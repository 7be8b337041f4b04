"""Named operations queries: run accounting, failure rates, proxies and endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import endpoints as E
from ..operators import proxies as P
from ..operators import runs as R
from ..operators.responses import classify_blocks
from ..session import prepare
from ..sources.ledger import json_lines
from ..sources.tables import read_log, read_table
from .publish import new_ledger


# Attempt counters per run, written independently in SQL.
RUN_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempt_log)
SELECT run_id,
       count(*) FILTER (WHERE status <> 'empty') AS attempts,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'empty') AS empty_polls
FROM a GROUP BY run_id
"""

# Outcomes per namespace and UTC clock hour.
HOURLY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempt_log)
SELECT namespace, date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE status <> 'empty') AS attempts,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status = 'empty') AS empty_polls,
       CASE WHEN count(*) FILTER (WHERE status IN ('success', 'failed')) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE status = 'failed')
                 / count(*) FILTER (WHERE status IN ('success', 'failed')) END AS failure_rate
FROM a GROUP BY namespace, date_trunc('hour', ts)
"""

# Failed attempts per namespace and reason with their share.
FAILURE_REASON_MIX_SQL = """
WITH f AS (SELECT DISTINCT * FROM attempt_log WHERE status = 'failed')
SELECT namespace, reason, count(*) AS failures,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY namespace) AS share
FROM f GROUP BY namespace, reason
"""

# Per URL attempt counts, first success and last status.
URL_ATTEMPT_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempt_log WHERE url IS NOT NULL)
SELECT url,
       count(*) FILTER (WHERE status <> 'empty') AS attempts,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'failed') AS failures,
       min(ts) FILTER (WHERE status = 'success') AS first_success_at,
       arg_max({'status': status, 'reason': reason}, seq).status AS last_status,
       arg_max({'status': status, 'reason': reason}, seq).reason AS last_reason
FROM a GROUP BY url
"""

# Proxy events by reason, counted per configured proxy.
PROXY_SUCCESS_RATE_SQL = """
WITH a AS (SELECT DISTINCT * FROM attempt_log
           WHERE proxy_id IS NOT NULL AND proxy_id <> 'direct://'),
ev AS (
  SELECT proxy_id,
         CASE WHEN status = 'success' THEN 1
              WHEN status = 'failed' AND reason = 'no_proxy' THEN 0
              WHEN status = 'failed' AND reason = 'invalid_json' THEN 1
              WHEN status = 'failed' AND reason IN ('empty_payload', 'normalize_error', 'missing_sku',
                                                    'bad_type', 'url_conflict') THEN 1
              ELSE 0 END AS s,
         CASE WHEN status = 'failed' AND coalesce(reason, '') NOT IN
                   ('no_proxy', 'empty_payload', 'normalize_error', 'missing_sku', 'bad_type', 'url_conflict')
              THEN 1 ELSE 0 END AS f
  FROM a),
c AS (SELECT proxy_id, sum(s) AS s, sum(f) AS f FROM ev GROUP BY proxy_id)
SELECT p.proxy_id, coalesce(c.s, 0) AS successes, coalesce(c.f, 0) AS failures,
       CASE WHEN coalesce(c.s, 0) + coalesce(c.f, 0) = 0 THEN 100.0
            ELSE 100.0 * c.s / (c.s + c.f) END AS success_rate
FROM proxy_pool p LEFT JOIN c USING (proxy_id)
WHERE p.proxy_id <> 'direct://'
"""


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_log(spark, data_dir, "attempt_log")


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, successes, failures and empty polls per run."""
    return R.run_stats(_attempts(spark, data_dir))


def run_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured run cut to its success and attempt budgets, with the stop reason."""
    attempts = _attempts(spark, data_dir)
    return R.run_budget(read_table(spark, data_dir, "run_configs"), attempts)


def progress_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress checkpoints every N attempts and a final one per configured run.

    They are written as one JSON object a line below ``spark.checkpoint.dir`` and read back from there.
    """
    attempts = _attempts(spark, data_dir)
    rows = R.progress_checkpoints(read_table(spark, data_dir, "run_configs"), attempts)
    ledger = new_ledger(spark, "checkpoints")
    ledger.publish("all", {"checkpoints": json_lines(rows)})
    return ledger.lines("checkpoints").select(F.from_json("value", rows.schema).alias("c")).select("c.*")


def trailing_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure percentage of the 60 s ending at every success or failure."""
    return R.trailing_failure_rate(_attempts(spark, data_dir))


def failure_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """60 s failure rate every 10 s per run, with the concurrency signal."""
    return R.windowed_rates(R.outcome_events(_attempts(spark, data_dir)))


def hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker outcomes per namespace and UTC hour."""
    return R.hourly_outcomes(_attempts(spark, data_dir))


def url_attempt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL: attempts, outcomes, first success and last status."""
    return R.url_attempt_counts(_attempts(spark, data_dir))


def failure_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts per namespace and reason with their share."""
    return R.failure_reason_mix(_attempts(spark, data_dir))


def proxy_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured proxy: successes, failures and success percentage."""
    attempts = _attempts(spark, data_dir)
    return P.success_rate(read_table(spark, data_dir, "proxy_pool"), P.proxy_events(attempts))


def _replayed(spark: SparkSession, data_dir: str, emit: str) -> DataFrame:
    attempts = _attempts(spark, data_dir)
    pool = read_table(spark, data_dir, "proxy_pool")
    as_of = attempts.agg(F.max("ts").alias("_as_of"))
    return P.replay(pool, P.proxy_events(attempts), as_of, emit)


def proxy_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed health score and cooldown state of every configured proxy."""
    return _replayed(spark, data_dir, "health")


def proxy_cooldowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cooldown period each proxy entered."""
    return _replayed(spark, data_dir, "cooldowns")


def proxy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available proxies ranked by health, with the preferred top half flagged."""
    health = _replayed(spark, data_dir, "health")
    return P.leaderboard(health, read_table(spark, data_dir, "proxy_pool"))


def proxy_block_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proxy: how captured responses split across block types."""
    prepare(spark)
    return P.block_mix(classify_blocks(read_log(spark, data_dir, "api_responses")))


def discover_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser requests to API-like endpoints with interesting headers only, credentials masked."""
    prepare(spark)
    return E.discover(read_table(spark, data_dir, "request_log"))


def endpoint_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct discovered endpoints with request counts, first and last seen, and header names."""
    prepare(spark)
    requests = read_table(spark, data_dir, "request_log")
    discovered = E.discover(requests).join(requests.select("seq", "captured_at"), "seq")
    return E.inventory(discovered)
