"""Table jobs: ``job(spark, path) -> DataFrame`` returning the job's report.

Each function applies one job to the tables under ``path``: it writes the next snapshot
of every table the job changes, new rows and rejected commands to a fresh folder on the
shared storage, and returns the report as written there. To choose the folder, use
:func:`run_and_write`.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.functions.columns import utc_date
from stockyard.functions.commands import commands, field, json_kind
from stockyard.operators import bookings, intake, people, planning, requests, risk, stock, tablejobs, throttle
from stockyard.operators.result import JobResult
from stockyard.plans.defaults import AS_OF
from stockyard.session import scratch_path
from stockyard.sources.documents import JSON_OPTIONS, write_json_lines
from stockyard.sources.tables import Tables


def run_and_write(job, spark: SparkSession, path: str, out_dir: str, **params) -> dict[str, str]:
    """Run operator ``job`` on the tables under ``path`` and write all its outputs."""
    return job(Tables(spark, path), **params).write(out_dir)


def apply(spark: SparkSession, result: JobResult) -> DataFrame:
    """Write all outputs of a job to a fresh shared folder; return its report read back."""
    written = result.write(scratch_path(spark, "job"))
    return spark.read.schema(result.report.schema).parquet(written["report"])


def ingest_commands(spark: SparkSession, path: str) -> DataFrame:
    """Typed, de-duplicated commands with their intake status."""
    return apply(spark, intake.ingest_commands(Tables(spark, path)))


def current_settings(spark: SparkSession, path: str) -> DataFrame:
    """Settings after merging permission saves (latest wins)."""
    return apply(spark, intake.current_settings(Tables(spark, path)))


def pick_lists(spark: SparkSession, path: str) -> DataFrame:
    """Master pick lists built from name upserts."""
    return apply(spark, intake.pick_lists(Tables(spark, path)))


def audit_page_access(spark: SparkSession, path: str) -> DataFrame:
    """Each page visit with whether the visitor's role was allowed the page."""
    return intake.audit_page_access(Tables(spark, path))


def throttle_logins(spark: SparkSession, path: str, limit: int = 10, window_seconds: int = 60) -> DataFrame:
    """Login attempts with whether the per-address throttle blocks them."""
    return throttle.throttle_logins(Tables(spark, path).access_log, limit, window_seconds)


def add_stock(spark: SparkSession, path: str) -> DataFrame:
    """Restocks applied per stock item."""
    return apply(spark, stock.add_stock(Tables(spark, path)))


def fulfill_supplies(spark: SparkSession, path: str) -> DataFrame:
    """Stock drawn per item by supply fulfilments."""
    return apply(spark, stock.fulfill_supplies(Tables(spark, path)))


def stock_balance_replay(spark: SparkSession, path: str) -> DataFrame:
    """Balance after every restock and draw, per stock item."""
    return stock.stock_balance_replay(Tables(spark, path))


def add_units(spark: SparkSession, path: str) -> DataFrame:
    """New units added by commands, numbered per model."""
    return apply(spark, stock.add_units(Tables(spark, path)))


def remove_units(spark: SparkSession, path: str) -> DataFrame:
    """Units removed by commands, per model, with lowered counters."""
    return apply(spark, stock.remove_units(Tables(spark, path)))


def _ids_with_references(t: Tables, table: str, refs: list[tuple[str, str]]) -> DataFrame:
    """Every id of ``table`` plus every id other tables refer to (some may be missing)."""
    ids = t[table].select("id")
    for other, column in refs:
        ids = ids.unionByName(t[other].select(F.col(column).alias("id")))
    return ids.filter(F.col("id").isNotNull()).distinct()


def delete_stock_items(spark: SparkSession, path: str) -> DataFrame:
    """Deletion outcome for every stock item id in use anywhere."""
    t = Tables(spark, path)
    ids = _ids_with_references(t, "stock_items", [("user_request_items", "stock_item_id"),
                                                  ("stock_additions", "stock_item_id")])
    return apply(spark, stock.delete_stock_items(t, ids))


def delete_users(spark: SparkSession, path: str) -> DataFrame:
    """Deletion outcome for every user id in use anywhere."""
    t = Tables(spark, path)
    ids = _ids_with_references(t, "users", [("bookings", "user_id"), ("user_requests", "user_id")])
    return apply(spark, stock.delete_users(t, ids))


def delete_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Deletion outcome for every equipment id in use anywhere."""
    t = Tables(spark, path)
    ids = _ids_with_references(t, "equipment", [("equipment_units", "equipment_id"), ("bookings", "equipment_id")])
    return apply(spark, stock.delete_equipment(t, ids))


def advance_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests after approve, reject and return commands."""
    return apply(spark, requests.advance_requests(Tables(spark, path)))


def assign_manifest_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Manifest numbers of fulfilled requests."""
    return apply(spark, requests.assign_manifest_numbers(Tables(spark, path)))


def assign_backload_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Yearly backload numbers of backloaded requests."""
    return apply(spark, requests.assign_backload_numbers(Tables(spark, path)))


def cancel_requests(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every cancel command."""
    return apply(spark, requests.cancel_requests(Tables(spark, path, write_commands_once=True)))


def delete_requests(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every delete command."""
    return apply(spark, requests.delete_requests(Tables(spark, path, write_commands_once=True)))


def create_requests(spark: SparkSession, path: str) -> DataFrame:
    """Request headers and lines from create commands."""
    return apply(spark, requests.create_requests(Tables(spark, path)))


def fulfill_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Equipment lines after unit assignment."""
    return apply(spark, requests.fulfill_equipment(Tables(spark, path, write_commands_once=True)))


def receive_requests(spark: SparkSession, path: str) -> DataFrame:
    """Bookings opened by hand-overs."""
    return apply(spark, requests.receive_requests(Tables(spark, path, write_commands_once=True)))


def complete_requests(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every completion command."""
    return apply(spark, requests.complete_requests(Tables(spark, path, write_commands_once=True)))


def revise_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Requests after manifest revisions."""
    return apply(spark, requests.revise_manifests(Tables(spark, path)))


def record_backloads(spark: SparkSession, path: str) -> DataFrame:
    """Requests after backload records."""
    return apply(spark, requests.record_backloads(Tables(spark, path)))


def create_direct_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Unit entries of direct manifests with how each was resolved."""
    return apply(spark, requests.create_direct_manifests(Tables(spark, path, write_commands_once=True)))


def create_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Admission outcome of every booking command."""
    return apply(spark, bookings.create_bookings(Tables(spark, path)))


def decide_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every approve, reject and cancel booking command."""
    return apply(spark, bookings.decide_bookings(Tables(spark, path)))


def open_returns(spark: SparkSession, path: str) -> DataFrame:
    """Inspections opened by return commands."""
    return apply(spark, bookings.open_returns(Tables(spark, path)))


def inspect_returns(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every inspection command."""
    return apply(spark, bookings.inspect_returns(Tables(spark, path)))


def progress_maintenance(spark: SparkSession, path: str) -> DataFrame:
    """Work orders after start and complete commands."""
    return apply(spark, bookings.progress_maintenance(Tables(spark, path)))


def remap_roles(spark: SparkSession, path: str, scheme: str = "app") -> DataFrame:
    """Users with roles rewritten under ``scheme``."""
    return apply(spark, tablejobs.remap_roles(Tables(spark, path), scheme))


def flag_overdue_maintenance(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Work orders after the overdue sweep at ``as_of``."""
    return apply(spark, tablejobs.flag_overdue_maintenance(Tables(spark, path), as_of))


def validate_tables(spark: SparkSession, path: str) -> DataFrame:
    """Constraint violations per table, rule and column."""
    return apply(spark, tablejobs.validate_tables(Tables(spark, path)))


def insert_rows(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    """Provision user accounts for login emails that match no user.

    Each distinct unknown email becomes a new active user (role 'user', name from
    the part before '@'); an email already held by a user, or one seen earlier in
    this run, is rejected.
    """
    t = Tables(spark, path)
    rows = (t.access_log.filter((F.col("kind") == "login") & F.col("email").isNotNull())
            .groupBy("email").agg(F.min("ts").alias("first_seen"))
            .select("email", F.substring_index("email", "@", 1).alias("name"), "first_seen"))
    return apply(spark, tablejobs.insert_rows(t, "users", rows, "email", as_of))


def patch_records(spark: SparkSession, path: str) -> DataFrame:
    """Apply work-order patches carried by completion commands.

    Each complete_maintenance command is a partial update of its work order: status
    and completed date always, notes and cost only when the payload names them (an
    explicit null clears the field).
    """
    t = Tables(spark, path)
    c = commands(t.command_log, ["complete_maintenance"])
    named = lambda k: F.coalesce(json_kind(f"$.{k}").isNotNull(), F.lit(False))
    fields = F.array_compact(F.array(F.lit("status"), F.lit("completed_date"),
                                     F.when(named("notes"), F.lit("notes")), F.when(named("cost"), F.lit("cost"))))
    patches = c.select(field("$.maintenance_id", "bigint").alias("id"), "ts", "seq", fields.alias("set_fields"),
                       F.lit("completed").alias("status"), utc_date("ts").alias("completed_date"),
                       field("$.notes").alias("notes"), field("$.cost", "decimal(10,2)").alias("cost"))
    return apply(spark, tablejobs.patch_records(t, "maintenance_records", patches))


def return_damage_risk(spark: SparkSession, path: str) -> DataFrame:
    """Damage risk of every unit from past completion results."""
    return risk.return_damage_risk(Tables(spark, path))


def merge_duplicate_users(spark: SparkSession, path: str) -> DataFrame:
    """Accounts merged into an older one with the same email, and how many references moved."""
    return apply(spark, people.merge_duplicate_users(Tables(spark, path)))


def user_dossiers(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Everything the tables hold about each user, also written as JSON lines (by default to a fresh shared folder)."""
    written = apply(spark, JobResult(people.user_dossiers(Tables(spark, path))))
    write_json_lines(written.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("document")), out_dir or scratch_path(spark, "dossiers"))
    return written


def schedule_maintenance(spark: SparkSession, path: str, as_of: dt.date = dt.date(2025, 1, 1), horizon_days: int = 365) -> DataFrame:
    """Routine work orders created for the time from ``as_of`` to ``horizon_days`` later."""
    return apply(spark, planning.schedule_maintenance(Tables(spark, path), as_of, horizon_days))
