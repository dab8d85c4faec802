"""Streaming intake of the command log and hourly command volumes."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from stockyard.functions.commands import classify, parse_payload
from stockyard.operators.intake import TYPED_COLUMNS
from stockyard.schemas import COMMAND_LOG
from stockyard.streaming.sinks import latest_per_key, read_batches, write_batch

TYPED_SCHEMA = StructType([
    StructField("command_id", StringType()), StructField("seq", LongType()), StructField("ts", TimestampType()),
    StructField("action", StringType()), StructField("request_id", LongType()),
    StructField("actor_id", LongType()), StructField("status", StringType()),
    StructField("payload", StringType()), StructField("batch_id", LongType()),
])


def command_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The command log as a stream (append-only files under ``source``)."""
    reader = spark.readStream.schema(COMMAND_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the intake stream: de-duplicate on command_id, classify, write.

    De-duplication keeps every command id seen in checkpointed state, so a
    re-delivery is dropped however late it comes and across restarts. 'ok' rows go
    to ``out/typed``, others to ``out/quarantine``, each micro-batch into its own
    folder (idempotent on replay).
    """
    typed = classify(parse_payload(command_stream(spark, source, max_files).dropDuplicates(["command_id"])))
    typed = typed.select(*TYPED_COLUMNS, "payload")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("status") == "ok"), f"{out}/typed", batch_id)
        write_batch(batch.filter(F.col("status") != "ok"), f"{out}/quarantine", batch_id)
        batch.unpersist()

    writer = typed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Typed and quarantined commands written by the intake stream."""
    typed = read_batches(spark, f"{out}/typed", TYPED_SCHEMA)
    bad = read_batches(spark, f"{out}/quarantine", TYPED_SCHEMA)
    return typed.unionByName(bad).select(*TYPED_COLUMNS)


VOLUME_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("action", StringType()),
    StructField("commands", LongType()), StructField("batch_id", LongType()),
])


def start_command_volume(spark: SparkSession, source: str, out: str, checkpoint: str,
                         lateness: str = "3 days", available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """Start hourly command counts per action, tolerating ``lateness``.

    Re-deliveries are dropped within the watermark; counts are kept per one-hour
    window in checkpointed state and written in update mode, one folder per batch.
    State for windows older than the watermark is dropped by Spark.
    """
    counts = (command_stream(spark, source, max_files)
              .withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["command_id"])
              .groupBy(F.window("ts", "1 hour"), "action").agg(F.count("*").alias("commands"))
              .select(F.col("window.start").alias("window_start"), "action", "commands"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_command_volume(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly counts: each (window, action) from its latest batch."""
    return latest_per_key(read_batches(spark, out, VOLUME_SCHEMA), ["window_start", "action"])
