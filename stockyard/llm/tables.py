"""Helpers shared by the corpus operators: intermediate tables and distributed running totals."""
from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockyard.session import scratch_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps then start from a table on shared storage, so a lost executor costs no
    recomputation, values such as generated row numbers stay as written, and the planner
    knows the table's true size when it considers a broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def likely_among(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` (a hash, long) may be in the only column of ``keys``.

    A bitmap of 2^26 bits, 8 MB whatever the data, goes to all tasks and keeps most other
    rows out of a join. With more than some 50 million keys it lets nearly all rows through.
    """
    slot = lambda c: F.col(c).bitwiseAND((1 << 26) - 1)
    key = keys.columns[0]
    bitmap = keys.groupBy(F.shiftright(slot(key), 15).alias("_part")).agg(F.bitmap_construct_agg(slot(key).bitwiseAND(32767)).alias("_bits"))
    own = df.withColumn("_part", F.shiftright(slot(column), 15)).withColumn("_place", slot(column).bitwiseAND(32767).cast("int"))
    octet = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return own.join(F.broadcast(bitmap), "_part").where(F.bit_get(octet, F.col("_place") % 8) == 1).select(df.columns)


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` (long) over all rows that sort before a row.

    Rows are range-partitioned and sorted by ``order`` (which must make them distinct),
    summed inside each partition, and shifted by the totals of earlier partitions. Only
    one number per partition meets in one place, so no key, however common, has to fit
    into one task. ``df`` must not have columns named ``_part`` or ``_base``.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.LongType()), T.StructField("_part", T.IntegerType())])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = batch[value].cumsum() + total
            yield batch.assign(**{out: sums - batch[value], "_part": part})
            total = int(sums.iloc[-1]) if len(sums) else total

    ranged = df.repartitionByRange(shuffle_partitions(df), *order).sortWithinPartitions(*order)
    summed = materialise(ranged.mapInPandas(add, schema), "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    base = summed.groupBy("_part").agg(F.sum(value).alias("_base")).select(
        "_part", F.coalesce(F.sum("_base").over(before), F.lit(0)).alias("_base"))
    # One row per shuffle partition, whatever the number of rows: safe to broadcast.
    return summed.join(F.broadcast(base), "_part").withColumn(out, F.col(out) + F.col("_base")).drop("_part", "_base")
