"""Login throttle against a direct fold, and every stream against its batch job."""
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stockyard.operators.throttle import fold_throttle, throttle_logins
from stockyard.plans import jobs, streams
from stockyard.sources.tables import Tables
from tests.helpers import tables, ts


def brute_force_throttle(rows, limit=10, window=60_000_000):
    """Per address, attempts in (ts, id) order through the throttle state machine."""
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r["ip"], []).append(r)
    out = {}
    for attempts in by_ip.values():
        attempts.sort(key=lambda r: (r["t"], r["id"]))
        count, reset_at = 0, None
        for r in attempts:
            if reset_at is not None and r["t"] < reset_at:
                if count >= limit:
                    out[r["id"]] = True
                    continue
                count += 1
            else:
                count, reset_at = 1, r["t"] + window
            if r["success"]:
                count, reset_at = 0, None
            out[r["id"]] = False
    return out


def test_eleventh_failure_blocked_and_window_reopens_at_sixty_seconds(spark):
    base = ts("2024-01-01 10:00:00")
    import datetime as dt
    rows = [{"id": i, "ts": base + dt.timedelta(seconds=i), "ip": "1.2.3.4", "kind": "login",
             "success": False} for i in range(11)]
    rows.append({"id": 11, "ts": base + dt.timedelta(seconds=60), "ip": "1.2.3.4", "kind": "login", "success": False})
    rows.append({"id": 11, "ts": base + dt.timedelta(seconds=60), "ip": "1.2.3.4", "kind": "login", "success": False})
    rows.append({"id": 12, "ts": base, "ip": "unknown", "kind": "page", "success": None})
    t = tables(spark, access_log=rows)
    flags = {r.id: r.blocked for r in throttle_logins(t.access_log).collect()}
    assert flags[10] is True
    assert flags[11] is False
    assert sum(flags.values()) == 1 and len(flags) == 12


def test_success_clears_the_window():
    t = [0, 1, 2, 3]
    assert list(fold_throttle(t, [False, True, False, False], 2, 60)) == [False, False, False, False]
    assert list(fold_throttle(t, [False, False, False, True], 2, 60)) == [False, False, True, True]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_throttle_matches_direct_fold(spark, data_root, dataset):
    t = Tables(spark, f"{data_root}/{dataset}")
    attempts = (t.access_log.filter(F.col("kind") == "login").dropDuplicates(["id"])
                .select("id", "ip", F.unix_micros("ts").alias("t"), "success").collect())
    want = brute_force_throttle([r.asDict() for r in attempts])
    got = {r.id: r.blocked for r in throttle_logins(t.access_log).collect()}
    assert got == want
    assert any(want.values())


@pytest.fixture
def checkpoint_root(spark):
    path = tempfile.mkdtemp(prefix="stockyard-test-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch(spark, sf001, checkpoint_root):
    cols = ["command_id", "seq", "ts", "action", "request_id", "actor_id", "status"]
    assert _rows(streams.ingest_commands_stream(spark, sf001), cols) == _rows(jobs.ingest_commands(spark, sf001), cols)


def test_volume_stream_counts_every_distinct_command(spark, sf001, checkpoint_root):
    got = streams.command_volume_stream(spark, sf001)
    batch = (Tables(spark, sf001).command_log.dropDuplicates(["command_id"])
             .groupBy(F.window("ts", "1 hour").start.alias("window_start"), "action")
             .agg(F.count("*").alias("commands")))
    cols = ["window_start", "action", "commands"]
    assert _rows(got, cols) == _rows(batch, cols)


def test_throttle_stream_equals_batch(spark, sf001, checkpoint_root):
    cols = ["id", "ip", "ts", "blocked"]
    assert _rows(streams.throttle_logins_stream(spark, sf001), cols) == _rows(jobs.throttle_logins(spark, sf001), cols)


def test_throttle_stream_over_several_batches_equals_batch(spark, sf001, checkpoint_root):
    """Four time-ordered files, one per micro-batch: state crosses batches and the watermark moves."""
    from stockyard.streaming import throttle as ts_
    src = os.path.join(checkpoint_root, "access")
    log = Tables(spark, sf001).access_log
    edges = log.select(F.percentile_approx(F.unix_micros("ts"), [0.25, 0.5, 0.75])).collect()[0][0]
    bounds = [None, *edges, None]
    for lo, hi in zip(bounds, bounds[1:]):
        part = log
        if lo is not None:
            part = part.filter(F.unix_micros("ts") >= lo)
        if hi is not None:
            part = part.filter(F.unix_micros("ts") < hi)
        part.coalesce(1).write.mode("append").parquet(src)
    out, ck = os.path.join(checkpoint_root, "throttle-out"), os.path.join(checkpoint_root, "throttle-ck")
    ts_.start_throttle_stream(spark, src, out, ck, max_files=1).awaitTermination()
    batches = spark.read.parquet(out).select("batch_id").distinct().count()
    assert batches >= 4
    cols = ["id", "ip", "ts", "blocked"]
    assert _rows(ts_.read_throttle(spark, out), cols) == _rows(jobs.throttle_logins(spark, sf001), cols)
