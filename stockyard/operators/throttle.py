"""Login throttle: which attempts a per-address limit blocks.

Per address, attempts are taken in (ts, id) order. A window opens at an attempt
when there is no state or the previous window has expired; within it the first
``limit`` attempts are allowed and later ones blocked (and not counted); an allowed
success clears the state. The window is neither tumbling nor a session window, so
it is computed as an ordered fold.

To keep the fold parallel, each address's timeline is cut wherever two consecutive
attempts are at least ``window`` apart: the state is certainly empty after such a
gap, so the pieces (segments) are independent and may be folded in different
tasks. The cut points are found from a per-window-bucket summary (earliest and
latest attempt per address and window-sized bucket), so no step sorts an
address's raw attempts in one task except the fold of a single segment.
"""
from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

# The grouped pandas functions below run on executors, which need not have this
# package installed: ship this module's code with the function instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = StructType([StructField("id", LongType()), StructField("blocked", BooleanType())])


def fold_throttle(ts_micros: np.ndarray, success: np.ndarray, limit: int, window_micros: int) -> np.ndarray:
    """Blocked flags for one address's attempts, already in (ts, id) order."""
    blocked = np.zeros(len(ts_micros), dtype=bool)
    count, reset_at = 0, None
    for i in range(len(ts_micros)):
        t = ts_micros[i]
        if reset_at is not None and t < reset_at:
            if count >= limit:
                blocked[i] = True
                continue
            count += 1
        else:
            count, reset_at = 1, t + window_micros
        if success[i]:
            count, reset_at = 0, None
    return blocked


def _fold_sorted(limit: int, window_micros: int):
    """Fold attempts arriving sorted by (ip, segment, t, id) across Arrow batches.

    State is carried from one batch to the next, so memory is one batch however
    many attempts a segment has; a new (ip, segment) starts from empty state.
    """
    def run(batches):
        key, count, reset_at = None, 0, None
        for pdf in batches:
            ips, segs = pdf["ip"].to_numpy(), pdf["segment"].to_numpy()
            ts_ = pdf["t"].to_numpy()
            ok = pdf["success"].fillna(False).to_numpy(dtype=bool)
            blocked = np.zeros(len(pdf), dtype=bool)
            for i in range(len(pdf)):
                k = (ips[i], segs[i])
                if k != key:
                    key, count, reset_at = k, 0, None
                t = ts_[i]
                if reset_at is not None and t < reset_at:
                    if count >= limit:
                        blocked[i] = True
                        continue
                    count += 1
                else:
                    count, reset_at = 1, t + window_micros
                if ok[i]:
                    count, reset_at = 0, None
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "blocked": blocked})
    return run


def login_attempts(access_log: DataFrame) -> DataFrame:
    """Login attempts, one per distinct id."""
    return (access_log.filter(F.col("kind") == "login").select("id", "ip", "ts", "success").distinct())


def throttle_segments(attempts: DataFrame, window_seconds: int) -> DataFrame:
    """Attempts with a ``segment`` number: independent pieces of each address's timeline."""
    w_micros = window_seconds * 1_000_000
    a = attempts.withColumn("t", F.unix_micros("ts")).withColumn("bucket", F.floor(F.col("t") / w_micros))
    buckets = a.groupBy("ip", "bucket").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    w = Window.partitionBy("ip").orderBy("bucket")
    gap = (F.col("first_t") - F.lag("last_t").over(w)) >= w_micros
    buckets = (buckets.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
               .withColumn("segment", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .select("ip", "bucket", "segment"))
    return a.join(buckets, ["ip", "bucket"])


def throttle_logins(access_log: DataFrame, limit: int = 10, window_seconds: int = 60) -> DataFrame:
    """Each login attempt with whether the throttle blocks it.

    A segment with at most ``limit`` attempts can never block, so only longer
    segments are folded: they are hash-partitioned by (ip, segment), sorted within
    each partition and folded in one streaming pass per partition.
    """
    attempts = login_attempts(access_log)
    seg = throttle_segments(attempts, window_seconds)
    sizes = seg.groupBy("ip", "segment").agg(F.count("*").alias("_n"))
    seg = seg.join(sizes, ["ip", "segment"])
    short = seg.filter(F.col("_n") <= limit).select("id", F.lit(False).alias("blocked"))
    folded = (seg.filter(F.col("_n") > limit).select("ip", "segment", "id", "t", "success")
              .repartition("ip", "segment").sortWithinPartitions("ip", "segment", "t", "id")
              .mapInPandas(_fold_sorted(limit, window_seconds * 1_000_000), BLOCK_SCHEMA))
    return attempts.join(short.unionByName(folded), "id").select("id", "ip", "ts", "blocked")
