from skuforge.operators import frontier as Fr
from skuforge.sources.tables import once_per_seq, read_table

WS = "".join(chr(c) for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 0x3000))


def _replay(rows):
    """Brute-force replay of the queue rule, one event at a time."""
    states = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.seq)):
        url = (r.url or "").strip(WS)
        if not url:
            continue
        key = (r.namespace, url)
        cur = states.get(key)
        state = cur[0] if cur else None
        nxt = None
        if state is None and r.event == "enqueued":
            nxt = "pending"
        elif state == "pending" and r.event == "leased":
            nxt = "processing"
        elif state == "processing" and r.event in ("done", "dead"):
            nxt = r.event
        elif state == "processing" and r.event == "requeued":
            nxt = "pending"
        if nxt:
            states[key] = (nxt, r.batch_id, r.seq)
    return states


def test_state_matches_one_by_one_replay(spark, data_root):
    for sub in ("odd", "sf0.001"):
        events = once_per_seq(read_table(spark, f"{data_root}/{sub}", "frontier_log"))
        expected = _replay(events.collect())
        got = {(r.namespace, r.url): (r.state, r.batch_id, r.seq) for r in Fr.frontier_state(events).collect()}
        assert got == expected


def test_pop_order_and_recovery(spark):
    rows = [
        (1, 0, "n", "a", "enqueued"), (2, 0, "n", "b", "enqueued"), (3, 0, "n", " c\t", "enqueued"),
        (4, 1, "n", "a", "leased"), (5, 2, "n", "a", "requeued"), (6, 2, "n", "b", "leased"),
        (7, 3, "n", "b", "done"), (8, 3, "n", "b", "enqueued"), (9, 3, "n", "", "enqueued"),
    ]
    events = spark.createDataFrame(rows, "seq bigint, batch_id bigint, namespace string, url string, event string")
    states = Fr.frontier_state(events)
    order = [r.url for r in Fr.next_batch(states, 10).orderBy("position").collect()]
    assert order == ["c", "a"]
    metrics = Fr.queue_metrics(states).collect()[0]
    assert (metrics.pending, metrics.processing, metrics.done, metrics.seen) == (2, 0, 1, 3)
    assert Fr.next_batch(states, 0).count() == 0
    leased = events.unionByName(spark.createDataFrame([(10, 4, "n", "c", "leased")], events.schema))
    rec = Fr.recover_inflight(Fr.frontier_state(leased), leased).collect()
    assert [(r.url, r.batch_id, r.seq, r.event) for r in rec] == [("c", 5, 11, "requeued")]


def test_a_compacted_log_keeps_states_and_order(spark, data_root):
    for sub in ("odd", "sf0.001"):
        events = once_per_seq(read_table(spark, f"{data_root}/{sub}", "frontier_log"))
        events = events.unionByName(spark.createDataFrame([(10**9, 5, "default", " never admitted", "leased"), (10**9 + 1, 6, "default", "never admitted", "done")], events.schema))
        kept = Fr.compact(events)
        rows = lambda df: sorted(map(tuple, df.collect()))
        for job in (Fr.frontier_state, Fr.enqueue_unseen, lambda e: Fr.next_batch(Fr.frontier_state(e), 50)):
            assert rows(job(kept)) == rows(job(events))
        assert rows(Fr.compact(kept)) == rows(kept)
        per_url = kept.groupBy("namespace", "url").count()
        assert per_url.selectExpr("max(count)").first()[0] <= 3
        assert [r.seq for r in kept.filter("url = 'never admitted'").collect()] == [10**9]
