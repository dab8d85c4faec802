"""The login throttle as a stream, with a bound on lateness.

Addresses are hashed into a fixed number of state groups. A group's state holds,
per address, the throttle state as of the watermark (count and window end) and the
attempts not yet behind the watermark. Each micro-batch folds a group's buffered
attempts per address in (ts, id) order from that state and emits a decision for
each: decisions for attempts behind the watermark are final (no earlier attempt
can still arrive) and those attempts leave the buffer; later ones are emitted
again when re-decided. Addresses whose window ended before the watermark leave the
state. The output keeps each attempt's latest decision, so after the input is
exhausted it equals the batch throttle.
"""
from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from stockyard.schemas import ACCESS_LOG
from stockyard.streaming.sinks import latest_per_key, read_batches, write_batch

# The state function runs on executors, which need not have this package
# installed: ship this module's code with the function instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = StructType([StructField("id", LongType()), StructField("ip", StringType()),
                            StructField("t", LongType()), StructField("blocked", BooleanType())])
STATE_SCHEMA = StructType([
    StructField("ips", ArrayType(StringType())), StructField("counts", ArrayType(LongType())),
    StructField("resets", ArrayType(LongType())),
    StructField("buf_ip", ArrayType(StringType())), StructField("buf_t", ArrayType(LongType())),
    StructField("buf_id", ArrayType(LongType())), StructField("buf_ok", ArrayType(BooleanType())),
])
# Default number of state groups addresses are hashed into. Each micro-batch calls
# the state function once per group instead of once per address, and a group's
# state holds the addresses active within the lateness bound; on a cluster, size it
# so a group holds a few thousand active addresses (for example 4096).
STATE_BUCKETS = 64


def _state_fn(limit: int, window_micros: int, lateness_micros: int):
    def run(key, pdfs, state):
        if state.exists:
            ips, counts, resets, b_ip, b_t, b_id, b_ok = state.get
            known = {ip: (int(c), None if r is None else int(r)) for ip, c, r in zip(ips, counts, resets)}
            buf = list(zip(b_ip, (int(x) for x in b_t), (int(x) for x in b_id), b_ok))
        else:
            known, buf = {}, []
        for pdf in pdfs:
            ok = pdf["success"].fillna(False).astype(bool)
            buf.extend(zip(pdf["ip"], pdf["t"].astype("int64"), pdf["id"].astype("int64"), ok))
        buf.sort(key=lambda r: (r[0], r[1], r[2]))
        wm = state.getCurrentWatermarkMs() * 1000
        out_ip, out_t, out_id, out_b = [], [], [], []
        keep = []
        final = dict(known)
        current_ip, count, reset_at, finalising = None, 0, None, True
        for ip, t, i, success in buf:
            if ip != current_ip:
                current_ip, finalising = ip, True
                count, reset_at = known.get(ip, (0, None))
            if reset_at is not None and t < reset_at:
                if count >= limit:
                    blocked = True
                else:
                    count, blocked = count + 1, False
            else:
                count, reset_at, blocked = 1, t + window_micros, False
            if not blocked and success:
                count, reset_at = 0, None
            out_ip.append(ip); out_t.append(t); out_id.append(i); out_b.append(blocked)
            if finalising and t < wm:
                final[ip] = (count, reset_at)
            else:
                finalising = False
                keep.append((ip, t, i, success))
        # An address whose window ends before the watermark has no effect on later attempts.
        final = {ip: cr for ip, cr in final.items()
                 if cr[1] is not None and cr[1] > wm or any(k[0] == ip for k in keep)}
        if final or keep:
            state.update(([*final], [c for c, _ in final.values()], [r for _, r in final.values()],
                          [k[0] for k in keep], [k[1] for k in keep], [k[2] for k in keep], [k[3] for k in keep]))
            horizon = max([k[1] for k in keep] + [r for _, r in final.values() if r is not None] + [wm])
            state.setTimeoutTimestamp(horizon // 1000 + lateness_micros // 1000 + 1)
        else:
            state.remove()
        if out_id:
            yield pd.DataFrame({"id": out_id, "ip": out_ip, "t": out_t, "blocked": out_b})
    return run


def start_throttle_stream(spark: SparkSession, source: str, out: str, checkpoint: str, limit: int = 10,
                          window_seconds: int = 60, lateness_seconds: int = 600, available_now: bool = True,
                          max_files: int | None = None, state_buckets: int = STATE_BUCKETS) -> StreamingQuery:
    """Start the streaming throttle over login attempts in the access log.

    ``state_buckets`` is fixed for the life of a checkpoint: changing it moves
    addresses between state groups, so start a new checkpoint when changing it.
    """
    reader = spark.readStream.schema(ACCESS_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    attempts = (reader.parquet(source).filter(F.col("kind") == "login")
                .withWatermark("ts", f"{lateness_seconds} seconds")
                .dropDuplicatesWithinWatermark(["id"])
                .select(F.pmod(F.xxhash64("ip"), F.lit(state_buckets)).alias("bucket"),
                        "ip", "id", "ts", F.unix_micros("ts").alias("t"), "success"))
    decided = attempts.groupBy("bucket").applyInPandasWithState(
        _state_fn(limit, window_seconds * 1_000_000, lateness_seconds * 1_000_000),
        OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.EventTimeTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = decided.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_throttle(spark: SparkSession, out: str) -> DataFrame:
    """Each attempt's latest decision."""
    schema = StructType(OUTPUT_SCHEMA.fields + [StructField("batch_id", LongType())])
    latest = latest_per_key(read_batches(spark, out, schema), ["id"])
    return latest.select("id", "ip", F.timestamp_micros("t").alias("ts"), "blocked")
