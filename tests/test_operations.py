"""Operations reports compared with plain loops over the logs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from skuforge.operators import frontier as Fr
from skuforge.plans import frontier, ingestion, operations, reports
from skuforge.sources.tables import once_per_seq, read_table


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def logged(spark, folder, name):
    return once_per_seq(read_table(spark, folder, name)).collect()


def events_by_run(spark, folder):
    runs = defaultdict(list)
    for r in logged(spark, folder, "attempt_log"):
        if r.status in ("success", "failed"):
            runs[r.run_id].append(r)
    return {run: sorted(rows, key=lambda r: r.ts) for run, rows in runs.items()}


def test_trailing_failure_rate(spark, folder):
    expected = {}
    for rows in events_by_run(spark, folder).values():
        low = high = failures = 0
        for r in rows:
            while high < len(rows) and rows[high].ts <= r.ts:
                failures += rows[high].status == "failed"
                high += 1
            while rows[low].ts < r.ts - timedelta(seconds=60):
                failures -= rows[low].status == "failed"
                low += 1
            expected[r.seq] = (high - low, failures, failures * 100.0 / (high - low))
    got = {r.seq: (r.events, r.failures, r.failure_rate) for r in operations.trailing_failure_rate(spark, folder).collect()}
    assert got == expected


def test_failure_rate_windows(spark, folder):
    counts = defaultdict(Counter)
    for run, rows in events_by_run(spark, folder).items():
        for r in rows:
            at = int(r.ts.replace(tzinfo=timezone.utc).timestamp())
            for start in range(at // 10 * 10 - 50, at // 10 * 10 + 1, 10):
                counts[run, datetime.fromtimestamp(start, timezone.utc).replace(tzinfo=None)][r.status] += 1
    expected = {}
    for key, c in counts.items():
        rate = c["failed"] * 100 / c.total()
        expected[key] = (c.total(), c["failed"], "decrease" if rate > 10 else "increase" if rate < 2 else "hold")
    got = {(r.run_id, r.window_start): (r.events, r.failures, r.signal) for r in operations.failure_rate_windows(spark, folder).collect()}
    assert got == expected


def test_progress_checkpoints(spark, folder):
    rows = sorted(logged(spark, folder, "attempt_log"), key=lambda r: r.seq)
    kept = {r.run_id: r for r in operations.run_budget(spark, folder).collect()}
    expected = []
    for config in read_table(spark, folder, "run_configs").collect():
        every = max(config.checkpoint_every if config.checkpoint_every is not None else 100, 1)
        counts, elapsed, last = Counter(), 0.001, None
        for r in [r for r in rows if r.run_id == config.run_id][:kept[config.run_id].kept]:
            counts[r.status] += 1
            attempts = counts.total() - counts["empty"]
            elapsed = max((r.ts - config.started_at).total_seconds(), 0.001)
            last = (config.run_id, attempts, counts["success"], counts["failed"], counts["empty"], round(elapsed, 2), round(counts["success"] / elapsed, 3))
            if r.status != "empty" and attempts % every == 0:
                expected.append((*last, f"progress_{attempts}", None))
        expected.append((*(last or (config.run_id, 0, 0, 0, 0, 0.0, 0.0)), "final", kept[config.run_id].stop_reason))
    got = [(r.run_id, r.attempts, r.successes, r.failures, r.empty_polls, r.elapsed_seconds, r.throughput_success_per_sec, r.label, r.stop_reason) for r in operations.progress_checkpoints(spark, folder).collect()]
    key = lambda r: (r[0], r[7])
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key), strict=True):
        assert g[:5] + g[7:] == e[:5] + e[7:] and g[5:7] == pytest.approx(e[5:7], abs=0.0101)


def test_endpoints(spark, folder):
    kept = ("authorization", "user-agent", "x-api-key", "x-csrf-token")
    expected = {}
    for r in read_table(spark, folder, "request_log").collect():
        if any(marker in r.url for marker in ("/api/", "/v2/", "graphql")):
            headers = {}
            for name, value in sorted((r.headers or {}).items()):
                if name.lower() in kept:
                    headers.setdefault(name.lower(), value if name.lower() == "user-agent" or value is None else "****")
            expected[r.seq] = (r.method, r.url, headers)
    assert {r.seq: (r.method, r.url, r.headers) for r in operations.discover_endpoints(spark, folder).collect()} == expected


def test_leaderboard(spark, folder):
    ranks = {r.proxy_id: r.pool_rank for r in read_table(spark, folder, "proxy_pool").collect()}
    health = operations.proxy_health(spark, folder).collect()
    order = sorted((r for r in health if not r.cooling), key=lambda r: (-r.health, ranks[r.proxy_id], r.proxy_id))
    places = {r.proxy_id: i for i, r in enumerate(order, 1)}
    top = max(1, len(order) // 2)
    expected = {(r.proxy_id, r.health, not r.cooling, places.get(r.proxy_id), places.get(r.proxy_id, top + 1) <= top) for r in health}
    assert set(map(tuple, operations.proxy_leaderboard(spark, folder).collect())) == expected


def test_attached_and_settled_captures(spark, folder):
    captures = {}
    for r in sorted(logged(spark, folder, "api_responses"), key=lambda r: r.seq):
        captures[r.namespace, r.url] = r
    for r in frontier.attach_responses(spark, folder).collect():
        c = captures.get((r.namespace, r.url))
        assert (r.capture_seq, r.fetched_at, r.status_code) == ((c.seq, c.fetched_at, c.status_code) if c else (None, None, None))
    failed = {r.seq for r in ingestion.dead_letters(spark, folder).select("seq").collect()}
    log = once_per_seq(read_table(spark, folder, "frontier_log"))
    leased = {(r.namespace, r.url) for r in Fr.frontier_state(log).collect() if r.state == "processing"}
    ends = {k: "dead" if captures[k].seq in failed else "done" for k in sorted(leased) if k in captures}
    last = log.selectExpr("max(batch_id) b", "max(seq) s").first()
    settled = frontier.settle_frontier(spark, folder)
    assert sorted(map(tuple, settled.collect())) == sorted((n, u, last.b + 1, last.s + i, e) for i, ((n, u), e) in enumerate(ends.items(), 1))
    after = {(r.namespace, r.url): r.state for r in Fr.frontier_state(log.unionByName(settled)).collect()}
    assert {k: after[k] for k in ends} == ends


def test_catalog_counts_and_lookups(spark, folder):
    catalog = ingestion.ingest_batch(spark, folder).collect()
    counts = Counter(r.source_site for r in catalog)
    assert {r.source_site: r.products for r in ingestion.catalog_site_counts(spark, folder).collect()} == {**counts, "*": len(catalog)}
    stored = read_table(spark, folder, "product_catalog").collect()
    brands = {r.brand for r in stored if r.brand} - {min(r.brand for r in stored if r.brand)}
    found = reports.lookup_products(spark, folder, "mirakart", brands).collect()
    assert sorted(r.sku for r in found) == sorted(r.sku for r in stored if r.source_site == "mirakart" and r.brand in brands)
