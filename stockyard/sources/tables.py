"""Typed scans of the domain tables (one Parquet dataset per table).

Each table is read with its declared schema: columns missing from an older file
layout come back as typed NULLs, and a table that does not exist yet reads as an
empty DataFrame if jobs of this library create it (settings, requisitions, inspection
images); any other missing table is an error. Filters and projections that jobs apply later are pushed into the
Parquet scan by Catalyst, so jobs never select columns by hand for speed.
"""
from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from stockyard.schemas import ALL_TABLES, DERIVED_TABLES
from stockyard.session import scratch_path

WRITES_AT_ONCE = 8

# Tables that grow with the business. The planner takes a few of their columns for small, going
# by the compressed file size, and would broadcast them through the driver.
GROWING_TABLES = {"user_requests", "user_request_items", "equipment_units", "bookings"}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", optional: bool = False) -> DataFrame:
    """Read table ``name`` from ``path/name.<fmt>`` with its declared schema."""
    return read_location(spark, f"{path.rstrip('/')}/{name}.{fmt}", name, fmt, optional)


def read_location(spark: SparkSession, location: str, name: str, fmt: str = "parquet", optional: bool = False) -> DataFrame:
    """Read table ``name`` stored at ``location``; an ``optional`` or derived table that does not exist reads as empty."""
    schema = ALL_TABLES[name]
    try:
        df = spark.read.schema(schema).format(fmt).load(location)
    except AnalysisException as exc:
        if (optional or name in DERIVED_TABLES) and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    return df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``: missing columns become typed NULLs, extra ones are dropped."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


class Tables:
    """Lazy accessor for the tables under one folder: ``t.equipment``, ``t["users"]``.

    Replacements for single tables (for instance the output of an earlier job) can be
    layered on with :meth:`replace`, so jobs compose without writing in between.
    """

    def __init__(self, spark: SparkSession, path: str | None, fmt: str = "parquet",
                 overrides: dict | None = None, commands_distinct: bool = False, write_commands_once: bool = False):
        self.spark, self.path, self.fmt = spark, path, fmt
        self._frames = dict(overrides or {})
        # True when the command log holds one row per command id already (as in a
        # batch folder), so jobs can skip de-duplicating it again.
        self.commands_distinct = commands_distinct
        # For jobs with several outputs: the commands a job asks for go to the shared
        # scratch folder, so the log is read and de-duplicated once, not for each output.
        # Their joins with growing tables are sort-merge joins: as the outputs are written at
        # the same time, the driver would hold a broadcast copy of a table for each of them.
        self.write_commands_once = write_commands_once and not commands_distinct
        self._written_commands: dict[tuple, DataFrame] = {}

    def written_commands(self, actions: tuple, distinct: DataFrame) -> DataFrame:
        """``distinct``, the commands of ``actions``, as written on first use."""
        if actions not in self._written_commands:
            location = scratch_path(self.spark, "commands")
            distinct.write.parquet(location)
            self._written_commands[actions] = self.spark.read.schema(distinct.schema).parquet(location)
        return self._written_commands[actions]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                self._frames[name] = self.spark.createDataFrame([], ALL_TABLES[name])
            else:
                df = read_table(self.spark, self.path, name, self.fmt)
                self._frames[name] = df.hint("merge") if self.write_commands_once and name in GROWING_TABLES else df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def replace(self, commands_distinct: bool | None = None, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update({k: conform(v, ALL_TABLES[k]) if k in ALL_TABLES else v for k, v in frames.items()})
        if commands_distinct is None:
            commands_distinct = self.commands_distinct and "command_log" not in frames
        changed = Tables(self.spark, self.path, self.fmt, merged, commands_distinct, self.write_commands_once)
        if "command_log" not in frames:
            changed._written_commands = self._written_commands
        return changed


def write_tables(frames: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists",
                 partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each DataFrame to ``out_dir/<name>.parquet``; returns the written paths.

    Several are written at the same time, so that the last tasks of one table do not leave
    the cluster idle. If one fails, the others still finish before the error is raised.

    Tables named in ``partition_by`` are written with one folder per value of
    those columns. By default an existing table location is an error: nothing
    already stored is replaced unless the caller asks for ``mode='overwrite'``.
    """
    locations = {name: f"{out_dir.rstrip('/')}/{name}.parquet" for name in frames}
    if not frames:
        return locations

    def write(name: str) -> None:
        writer = frames[name].write.mode(mode)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(locations[name])

    session = next(iter(frames.values())).sparkSession
    with ThreadPoolExecutor(min(len(frames), WRITES_AT_ONCE)) as pool:
        # Each write gets its own copy of the caller's job settings, such as its job group.
        for done in [pool.submit(inheritable_thread_target(session)(write), name) for name in frames]:
            done.result()
    return locations
