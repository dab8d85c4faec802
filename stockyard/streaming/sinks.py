"""Idempotent micro-batch output: each batch owns one ``batch_id=N`` folder.

A micro-batch that is replayed after a failure (same id, same input offsets)
replaces the folder its own earlier attempt wrote, so the output holds every batch
exactly once. These folders are derived by the stream from its output location and
batch id; nothing else is ever replaced. Readers take the union of batch folders,
or the latest batch per key for update-mode outputs.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_location(path: str, table: str) -> str:
    """Stream source for a table stored as ``<path>/<table>.parquet`` (file or folder)."""
    return f"{path.rstrip('/')}/{table}.parque[t]"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """All rows written under ``out`` (with their ``batch_id``); empty when none."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(out)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from its latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
            .select(*keys, "_r.*"))
