"""Apply one batch of mixed workflow commands to all tables, in ``(ts, seq)`` order.

``replay`` works out the tables after the batch; here each table that the batch can change is
written once. Refused commands go to ``rejects.parquet`` in the batch folder, with the reason.

The batch ends by writing a manifest: for every table, the location of its latest
snapshot (written by this batch, or the one the batch started from).
Readers open a batch only through its manifest, which is written last, so a batch
interrupted part-way is never read. All folders are derived from the batch id;
running a batch id again (a replayed micro-batch) replaces only what that batch
wrote before.
"""
from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockyard.operators.replay import BOOKING_ACTIONS, REQUEST_ACTIONS, replay
from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables, conform, read_location

# The actions that can change each table.
CHANGED_BY = {
    "user_requests": ["create_request", "direct_manifest", *REQUEST_ACTIONS],
    "user_request_items": ["create_request", "direct_manifest", "fulfill", "receive", "delete_request"],
    "bookings": ["create_booking", "receive", "complete", *BOOKING_ACTIONS],
    "booking_return_inspections": ["open_return", "inspect_return"],
    "equipment_units": ["add_unit", "remove_unit", "direct_manifest", "fulfill", "receive", "complete", "cancel_request",
                        "delete_request", "complete_maintenance"],
    "equipment": ["add_unit", "remove_unit", "direct_manifest", "fulfill", "receive", "complete", "cancel_request",
                  "delete_request", "complete_maintenance", "record_backload", "create_booking", "reject_booking",
                  "cancel_booking"],
    "maintenance_records": ["complete", "start_maintenance", "complete_maintenance"],
    "stock_items": ["add_stock", "fulfill"],
    "stock_additions": ["add_stock"],
    "requisitions": ["fulfill"],
    "requisition_items": ["fulfill"],
    "settings": ["save_permissions"],
    "pick_lists": ["upsert_name"],
}

# Tables written at once: their writes are independent Spark jobs.
WRITE_THREADS = 4


def write_snapshot(df: DataFrame, location: str) -> None:
    """Write whole tables densely: every batch writes them anew, and older batches stay."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(location)


def _write_all(frames: dict[str, DataFrame], locations: dict[str, str]) -> None:
    """Write each frame to its location, submitting the independent jobs concurrently."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(write_snapshot, df, locations[name]) for name, df in frames.items()]
        for f in futures:
            f.result()


MANIFEST_SCHEMA = StructType([StructField("table_name", StringType()), StructField("location", StringType())])


def read_snapshot(spark: SparkSession, batch_dir: str) -> Tables:
    """The tables as a batch left them, through its manifest (one row per table)."""
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{batch_dir.rstrip('/')}/manifest").collect()
    frames = {r.table_name: read_location(spark, r.location, r.table_name) for r in rows}
    return Tables(spark, None, overrides=frames)


def apply_command_batch(spark: SparkSession, tables: Tables, batch_commands: DataFrame, out_dir: str,
                        batch_id: int | str, source_locations: dict[str, str] | None = None, stored: bool = False) -> DataFrame:
    """Apply ``batch_commands`` to ``tables`` and write the batch under ``out_dir/batch_id=N``.

    ``source_locations`` maps tables to where the starting snapshot is stored, for
    the manifest (tables not listed are written once if the batch leaves them
    unchanged but they have no stored location). ``stored`` says that ``batch_commands`` are read
    from files and hold one row per command, so they are not written again. Returns one row per action: how many
    commands the batch held, how many of them were refused, and the tables they can change.
    """
    base = f"{out_dir.rstrip('/')}/batch_id={batch_id}"

    def keep(df: DataFrame, name: str) -> DataFrame:
        location = f"{base}/steps/{name}.parquet"
        write_snapshot(df, location)
        return spark.read.schema(df.schema).parquet(location)

    batch = conform(batch_commands, ALL_TABLES["command_log"])
    if not stored:
        batch = keep(batch.distinct(), "commands")
    actions = {r.action for r in batch.select("action").distinct().collect()}
    after, rejects = replay(tables.replace(command_log=batch, commands_distinct=True), keep)
    changed = {name: conform(after[name], ALL_TABLES[name]) for name, by in CHANGED_BY.items() if actions & set(by)}
    locations = {name: f"{base}/{name}.parquet" for name in changed}
    _write_all(changed | {"rejects": rejects}, locations | {"rejects": f"{base}/rejects.parquet"})
    locations = dict(source_locations or {}) | locations
    missing = {t: f"{base}/initial/{t}.parquet" for t in ALL_TABLES if t not in locations and t != "command_log"}
    _write_all({t: tables[t] for t in missing}, missing)
    locations.update(missing)
    spark.createDataFrame(sorted(locations.items()), MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        f"{base}/manifest")
    refused = spark.read.schema(rejects.schema).parquet(f"{base}/rejects.parquet").select("command_id").distinct()
    can_change = [(action, name) for name, by in CHANGED_BY.items() for action in by]
    changes = (spark.createDataFrame(can_change, "action string, name string")
               .groupBy("action").agg(F.sort_array(F.collect_list("name")).alias("tables")))
    return (batch.join(refused.withColumn("refused", F.lit(1)), "command_id", "left").groupBy("action")
            .agg(F.count("*").alias("commands"), F.count("refused").alias("refused"))
            .join(changes, "action", "left"))
