"""Ordered numbering and running totals that do not funnel a key into one task.

A window partitioned only by a key sends every row of that key to one task. When
one key can hold a large share of all rows (a busy model, one stock item, the
single global sequence of document numbers), these helpers split each key's
ordered rows into buckets (by default the UTC day), work within (key, bucket) in
parallel, and carry the state across buckets through a small per-bucket summary
(one row per key and bucket), which is the only thing scanned per key.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import utc_date


def day_bucket(ts="ts") -> Column:
    """Default bucket: days since the epoch of the UTC timestamp."""
    return F.unix_date(utc_date(ts))


def _join_keys(keys):
    return [*keys, "_bucket"]


def ordered_rank(df: DataFrame, keys: list[str], order: list, bucket: Column,
                 out: str = "rank") -> DataFrame:
    """Add ``out``: 1, 2, ... within ``keys`` in ``order`` (which must be unique).

    ``bucket`` must be non-decreasing in ``order`` within a key (e.g. the day of the
    ordering timestamp). Rows are numbered within (key, bucket); the offsets are
    exclusive running sums of bucket sizes, computed on the bucket summary.
    """
    df = df.withColumn("_bucket", bucket)
    local = df.withColumn("_local", F.row_number().over(
        Window.partitionBy(*_join_keys(keys)).orderBy(*order)))
    sizes = df.groupBy(*_join_keys(keys)).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*_join_keys(keys), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, _join_keys(keys))
            .withColumn(out, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def running_sum_min(df: DataFrame, keys: list[str], order: list, bucket: Column,
                    delta: str, mark: str) -> DataFrame:
    """Add ``run_sum`` (inclusive running sum of ``delta``) and ``run_min`` (running
    minimum of ``run_sum`` over rows where ``mark`` is true; NULL before the first).

    Both are exact prefix scans over (key, order), computed per (key, bucket) and
    stitched together with per-bucket totals.
    """
    df = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*_join_keys(keys)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = (df.withColumn("_s", F.sum(delta).over(w))
               .withColumn("_m", F.min(F.when(F.col(mark), F.col("_s"))).over(w)))
    summary = (local.groupBy(*_join_keys(keys))
               .agg(F.sum(delta).alias("_tot"), F.min(F.when(F.col(mark), F.col("_s"))).alias("_bmin")))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    # Minimum reached before this bucket, in absolute terms.
    summary = summary.withColumn("_pmin", F.min(F.col("_off") + F.col("_bmin")).over(before))
    return (local.join(summary.select(*_join_keys(keys), "_off", "_pmin"), _join_keys(keys))
            .withColumn("run_sum", F.col("_off") + F.col("_s"))
            .withColumn("run_min", F.least(F.col("_pmin"), F.col("_off") + F.col("_m")))
            .drop("_bucket", "_s", "_m", "_off", "_pmin"))
