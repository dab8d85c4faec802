"""Continuous application of the workflow, in the order in which commands were given.

Re-deliveries are dropped with checkpointed state. Commands may arrive late, so each one waits
until a command that is newer by ``LATENESS`` has arrived; the tables then do not depend on where
the stream is cut into micro-batches. Only a command that comes later still is applied out of order.

Micro-batch N is applied to the snapshot that batch N-1 left (read through its manifest)
and written under ``batch_id=N``, with the commands that still wait beside it. A batch replayed
after a failure rewrites the same folder, and its manifest, written last, is what the next batch reads.
"""
from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard.operators.workflow import MANIFEST_SCHEMA, apply_command_batch, read_snapshot, write_snapshot
from stockyard.schemas import COMMAND_LOG
from stockyard.sources.tables import Tables
from stockyard.streaming.commands import command_stream

LATENESS = timedelta(days=3)


def _locations(spark: SparkSession, folder: str) -> dict[str, str]:
    return {r.table_name: r.location for r in spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest").collect()}


def start_workflow_stream(spark: SparkSession, tables: Tables, stored: dict[str, str], source: str, out: str,
                          checkpoint: str, available_now: bool = True, max_files: int | None = None,
                          lateness: timedelta = LATENESS) -> StreamingQuery:
    """Start applying commands from ``source`` to ``tables`` (stored at ``stored`` locations)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        start, locations = tables, stored
        if batch_id > 0:
            previous = f"{out}/batch_id={batch_id - 1}"
            start, locations = read_snapshot(spark, previous), _locations(spark, previous)
            batch = batch.unionByName(spark.read.schema(COMMAND_LOG).parquet(f"{previous}/waiting"))
        folder = f"{out}/batch_id={batch_id}"
        write_snapshot(batch, f"{folder}/received")
        received = spark.read.schema(COMMAND_LOG).parquet(f"{folder}/received")
        # The newest command always waits, so the next batch knows how far the log has come.
        newest = received.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
        waits = F.unix_micros("ts") > newest - lateness // timedelta(microseconds=1)
        write_snapshot(received.filter(waits), f"{folder}/waiting")
        summary = apply_command_batch(spark, start, received.filter(~waits), out, batch_id, locations, stored=True)
        summary.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/summary/batch_id={batch_id}")

    stream = command_stream(spark, source, max_files).dropDuplicates(["command_id"])
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def apply_waiting(spark: SparkSession, out: str) -> tuple[str, DataFrame]:
    """Apply the commands that still wait after the last batch, as if no late ones could come.

    Returns the folder of the resulting snapshot and what was applied. The stream itself never
    reads that snapshot, so it can go on afterwards as if this had not been called.
    """
    last = latest_batch(spark, out)
    folder = f"{out}/batch_id={last}"
    waiting = spark.read.schema(COMMAND_LOG).parquet(f"{folder}/waiting")
    summary = apply_command_batch(spark, read_snapshot(spark, folder), waiting, f"{out}/complete", last, _locations(spark, folder), stored=True)
    return f"{out}/complete/batch_id={last}", summary


def latest_batch(spark: SparkSession, out: str) -> int:
    """The id of the last completed batch (its summary is written after its manifest)."""
    return spark.read.parquet(f"{out}/summary").agg(F.max("batch_id")).collect()[0][0]
