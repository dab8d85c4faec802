"""The workflow stream over several micro-batches, stopped and restarted."""
import os
import tempfile
import time

from pyspark.sql import functions as F

from stockyard.functions.commands import distinct_commands
from stockyard.operators.workflow import apply_command_batch, read_snapshot
from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables
from stockyard.streaming.workflow import apply_waiting, latest_batch, start_workflow_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restarted_stream_ends_like_one_batch(spark, data_root):
    path = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stockyard-wf-stream-")
    log = Tables(spark, path).command_log
    edges = log.select(F.percentile_approx(F.unix_micros("ts"), [0.5])).collect()[0][0]
    for lo, hi in zip([None, *edges], [*edges, None]):
        part = log
        if lo is not None:
            part = part.filter(F.unix_micros("ts") >= lo)
        if hi is not None:
            part = part.filter(F.unix_micros("ts") < hi)
        part.coalesce(1).write.mode("append").parquet(f"{root}/log")
    stored = {name: f"{path}/{name}.parquet" for name in ALL_TABLES}
    out, ck = f"{root}/out", f"{root}/ck"
    q = start_workflow_stream(spark, Tables(spark, path), stored, f"{root}/log", out, ck,
                              available_now=False, max_files=1)
    deadline = time.time() + 300
    while time.time() < deadline and not os.path.exists(f"{out}/summary/batch_id=0"):
        time.sleep(1)
    q.stop()
    start_workflow_stream(spark, Tables(spark, path), stored, f"{root}/log", out, ck, max_files=1).awaitTermination()
    last = latest_batch(spark, out)
    assert last == 1
    complete, _ = apply_waiting(spark, out)
    streamed = read_snapshot(spark, complete)
    apply_command_batch(spark, Tables(spark, path), distinct_commands(log), f"{root}/whole", 0, stored)
    tables = read_snapshot(spark, f"{root}/whole/batch_id=0")
    for name in ["user_requests", "equipment", "equipment_units", "bookings", "stock_items"]:
        assert _rows(streamed[name]) == _rows(tables[name]), name
