"""Streaming jobs run to completion over the tables under ``path``.

Each function starts its stream with an available-now trigger over the table
files, waits for it to drain, and returns what the stream wrote. Outputs and
checkpoints go to a fresh folder under the session's checkpoint folder.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.commands import distinct_commands
from stockyard.operators.workflow import apply_command_batch
from stockyard.schemas import ALL_TABLES
from stockyard.session import scratch_path
from stockyard.sources.tables import Tables
from stockyard.streaming import commands as command_streams
from stockyard.streaming import throttle as throttle_stream
from stockyard.streaming import workflow as workflow_stream
from stockyard.streaming.sinks import source_location


def ingest_commands_stream(spark: SparkSession, path: str) -> DataFrame:
    """Typed commands from the command log read as a stream."""
    work = scratch_path(spark, "ingest-commands")
    q = command_streams.start_ingest(spark, source_location(path, "command_log"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return command_streams.read_ingested(spark, f"{work}/out")


def command_volume_stream(spark: SparkSession, path: str) -> DataFrame:
    """Hourly command counts per action from the command log read as a stream."""
    work = scratch_path(spark, "command-volume")
    q = command_streams.start_command_volume(spark, source_location(path, "command_log"), f"{work}/out",
                                             f"{work}/checkpoint")
    q.awaitTermination()
    return command_streams.read_command_volume(spark, f"{work}/out")


def throttle_logins_stream(spark: SparkSession, path: str) -> DataFrame:
    """The login throttle over the access log read as a stream."""
    work = scratch_path(spark, "throttle")
    q = throttle_stream.start_throttle_stream(spark, source_location(path, "access_log"), f"{work}/out",
                                              f"{work}/checkpoint")
    q.awaitTermination()
    return throttle_stream.read_throttle(spark, f"{work}/out")


def _stored(path: str) -> dict[str, str]:
    return {name: f"{path.rstrip('/')}/{name}.parquet" for name in ALL_TABLES}


def apply_command_batch_job(spark: SparkSession, path: str) -> DataFrame:
    """Apply the whole command log as one batch; returns what became of the commands of each action."""
    work = scratch_path(spark, "command-batch")
    t = Tables(spark, path)
    return apply_command_batch(spark, t, distinct_commands(t.command_log), work, 0, _stored(path))


def apply_command_stream(spark: SparkSession, path: str) -> DataFrame:
    """Apply the workflow continuously from the command log read as a stream; returns
    what became of the commands of each action, per micro-batch."""
    work = scratch_path(spark, "command-stream")
    q = workflow_stream.start_workflow_stream(spark, Tables(spark, path), _stored(path), source_location(path, "command_log"),
                                              f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    _, rest = workflow_stream.apply_waiting(spark, f"{work}/out")
    applied = spark.read.parquet(f"{work}/out/summary")
    return applied.unionByName(rest.withColumn("batch_id", F.lit(None).cast("int")))
