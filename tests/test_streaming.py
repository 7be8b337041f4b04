import json
import os
from datetime import datetime, timedelta

import pandas as pd

from skuforge.operators import frontier as Fr
from skuforge.operators import proxies as P
from skuforge.sources.tables import once_per_seq, read_table
from skuforge.streaming import jobs
from skuforge.streaming.keyed import _follow_url


def _split(spark, src, dst, name, parts):
    """Write a table as several files in seq order, each a later micro-batch."""
    df = read_table(spark, src, name).orderBy("seq")
    rows = df.collect()
    step = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * step:(i + 1) * step], df.schema)
        chunk.coalesce(1).write.parquet(f"{dst}/_tmp{i}")
        part = [f for f in os.listdir(f"{dst}/_tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{dst}/_tmp{i}/{part}", f"{dst}/{name}-{i:03d}.parquet")


def _same(got, want, columns=None):
    """Whether two DataFrames hold the same rows, in any order."""
    columns = columns or want.columns
    key = lambda row: [(v is not None, str(v)) for v in row]
    assert sorted(map(tuple, got.select(columns).collect()), key=key) == sorted(map(tuple, want.select(columns).collect()), key=key)


def test_keyed_streams_equal_batch_for_any_split(spark, data_root, scratch):
    """Files of a few rows each, the last one delivering earlier rows again, and a restart half way."""
    src, data = f"{data_root}/odd", f"{scratch}/data"
    os.makedirs(data)
    read_table(spark, src, "proxy_pool").write.parquet(f"{data}/proxy_pool.parquet")
    for name, order in (("frontier_log", ["batch_id", "seq"]), ("attempt_log", ["seq"])):
        log = read_table(spark, src, name)
        rows = log.orderBy(order).collect()
        cuts = [0, 7, len(rows) // 3, len(rows) // 2, len(rows)]
        parts = [rows[a:b] for a, b in zip(cuts, cuts[1:])] + [rows[3:len(rows) // 4]]
        for i, part in enumerate(parts):
            spark.createDataFrame(part, log.schema).coalesce(1).write.parquet(f"{scratch}/{name}/{i}")
    events = once_per_seq(read_table(spark, src, "frontier_log"))
    attempts = once_per_seq(read_table(spark, src, "attempt_log"))
    as_of = attempts.selectExpr("max(ts) _as_of")
    expected = {
        "frontier_log": {jobs.dedupe_urls_stream: Fr.enqueue_unseen(events), jobs.queue_metrics_stream: Fr.queue_metrics(Fr.frontier_state(events))},
        "attempt_log": {jobs.proxy_health_stream: P.replay(read_table(spark, src, "proxy_pool"), P.proxy_events(attempts), as_of)},
    }
    for name, streams in expected.items():
        for arrived in (2, 5):  # the stream stops after two files and starts again when the others have come
            for i in range(arrived):
                part = next(f for f in os.listdir(f"{scratch}/{name}/{i}") if f.endswith(".parquet"))
                if not os.path.exists(f"{data}/{name}-{i}.parquet"):
                    os.link(f"{scratch}/{name}/{i}/{part}", f"{data}/{name}-{i}.parquet")
                    os.utime(f"{data}/{name}-{i}.parquet", (1e9 + i, 1e9 + i))
            for stream, want in streams.items():
                got = stream(spark, data, f"{scratch}/{stream.__name__}", f"{scratch}/{stream.__name__}-progress", 1)
                if arrived == 5:
                    _same(got, want)


def test_a_url_is_followed_by_whole_columns():
    """Selecting rows or several columns of a DataFrame for each URL would cost more than all else."""
    class State:
        exists, kept = False, None

        def update(self, values):
            self.kept = values

    part = {"batch_id": pd.Series([2, 1, 1]), "seq": pd.Series([3, 2, 1]), "event": pd.Series(["done", "leased", "enqueued"])}
    state = State()
    (changes,) = _follow_url(("n", "u"), iter([part]), state)
    assert changes.values.tolist() == [["n", "u", None, "done", 1, 1]] and state.kept == ("done", 2, 3)
