"""Cart bookings, their returns and inspections, and work-order progress."""
from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from stockyard.functions.columns import utc_date
from stockyard.functions.commands import commands, field, id_field, order_key
from stockyard.operators.requests import _apply_updates, set_unit_status
from stockyard.operators.result import JobResult
from stockyard.operators.stock import _new_id
from stockyard.sources.tables import Tables

# The grouped pandas functions below run on executors, which need not have this
# package installed: ship this module's code with the function instead of by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADMISSION_SCHEMA = StructType([
    StructField("command_id", StringType()), StructField("accepted", BooleanType()),
    StructField("remaining_after", IntegerType()),
])


def _admit_sorted(batches):
    """Admit booking requests arriving sorted by (model, ts, seq, command_id).

    A request is admitted when its quantity fits in what remains of the model's
    available count; a refused request consumes nothing, so this is a fold, not a
    running sum. State (the model and what remains) is carried across Arrow batches,
    so memory stays at one batch however many requests a model gets.
    """
    model, remaining = None, 0
    for pdf in batches:
        models = pdf["equipment_id"].to_numpy()
        avail = pdf["available"].to_numpy()
        qty = pdf["quantity"].to_numpy()
        accepted = np.zeros(len(pdf), dtype=bool)
        after = np.zeros(len(pdf), dtype=np.int64)
        for i in range(len(pdf)):
            if models[i] != model:
                model = models[i]
                remaining = 0 if pd.isna(avail[i]) else int(avail[i])
            if qty[i] <= remaining:
                remaining -= int(qty[i])
                accepted[i] = True
            after[i] = remaining
        yield pd.DataFrame({"command_id": pdf["command_id"].to_numpy(), "accepted": accepted,
                            "remaining_after": after.astype("int32")})


def resolve_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_id``: ``given_user`` when it is an id, else the smallest id of the user
    whose email equals ``user_email`` exactly, else NULL."""
    by_email = users.groupBy(F.col("email").alias("user_email")).agg(F.min("id").alias("_email_user"))
    return (rows.join(by_email, "user_email", "left")
            .withColumn("user_id", F.coalesce("given_user", "_email_user")).drop("_email_user"))


def booking_orders(t: Tables) -> DataFrame:
    """Cart bookings asked for, with borrower and model resolved; ``reason`` says what is unknown."""
    cmds = commands(t, ["create_booking"]).select(
        "command_id", "ts", "seq", id_field("$.user_id").alias("given_user"), field("$.user_email").alias("user_email"),
        id_field("$.equipment_id").alias("equipment_id"),
        F.coalesce(field("$.quantity", "int"), F.lit(1)).alias("quantity"),
        field("$.start_date", "timestamp").alias("start_date"), field("$.end_date", "timestamp").alias("end_date"),
        field("$.purpose").alias("purpose"))
    eq = t.equipment.select(F.col("id").alias("equipment_id"), F.col("available_quantity").alias("available"))
    eq = eq.withColumn("_eq", F.lit(True))
    return (resolve_users(cmds, t.users).join(eq, "equipment_id", "left")
            .withColumn("reason", F.when(F.col("user_id").isNull(), "unknown_user")
                        .when(F.col("_eq").isNull(), "unknown_equipment")))


def create_bookings(t: Tables) -> JobResult:
    """Admit cart bookings: resolve the borrower, check the model and its capacity.

    Borrower and model checks are joins. Capacity admission is an ordered fold per
    model over the commands that passed both checks: hash-partitioned by model,
    sorted within each partition and folded in one streaming pass per partition.
    """
    j = booking_orders(t)
    checked = j.filter(F.col("reason").isNull())
    admitted = (checked.select("equipment_id", "command_id", "ts", "seq", "quantity", "available")
                .repartition("equipment_id").sortWithinPartitions("equipment_id", "ts", "seq", "command_id")
                .mapInPandas(_admit_sorted, ADMISSION_SCHEMA))
    report = (j.join(admitted, "command_id", "left")
              .select("command_id", "user_id", "equipment_id", "quantity",
                      F.coalesce("accepted", F.lit(False)).alias("accepted"),
                      F.coalesce(F.col("reason"), F.when(~F.col("accepted"), F.lit("insufficient"))).alias("reason"),
                      F.when(F.col("accepted"), F.lit("pending")).alias("status"), "remaining_after",
                      "start_date", "end_date", "purpose", "ts"))
    ok = report.filter(F.col("accepted"))
    new_bookings = ok.select(_new_id(F.lit("bookings"), "command_id").alias("id"), "equipment_id", "user_id",
                             "quantity", "start_date", "end_date", "purpose", F.lit("pending").alias("status"),
                             F.lit("cart").alias("booking_source"), F.col("ts").alias("created_at"),
                             F.col("ts").alias("updated_at"))
    held = ok.groupBy("equipment_id").agg(F.sum("quantity").alias("_held"))
    e = t.equipment
    next_eq = (e.join(held.withColumnRenamed("equipment_id", "_eid"), e["id"] == F.col("_eid"), "left")
               .withColumn("available_quantity",
                           (F.col("available_quantity") - F.coalesce("_held", F.lit(0))).cast("int"))
               .select(*e.columns))
    rejects = report.filter(~F.col("accepted")).select("command_id", "user_id", "equipment_id", "quantity", "reason")
    return JobResult(report.drop("start_date", "end_date", "purpose", "ts"),
                     tables={"equipment": next_eq}, appends={"bookings": new_bookings}, rejects=rejects)


def decide_bookings(t: Tables) -> JobResult:
    """Approve, reject and cancel bookings in order; reject and cancel release units.

    A cancel applies only while the booking is pending. Since no command sets a
    booking back to pending, a cancel applies exactly when the booking started
    pending and no approve, reject or cancel came before it; that is a per-booking
    window over its (few) commands, not a fold.
    """
    a = F.col("action")
    cmds = commands(t, ["approve_booking", "reject_booking", "cancel_booking"]).select(
        "command_id", "action", "ts", "seq", id_field("$.booking_id").alias("booking_id"),
        id_field("$.approved_by").alias("p_by"), field("$.reason").alias("p_reason"))
    b = t.bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("initial"),
                          F.col("approved_by").alias("initial_by"), "equipment_id", "quantity",
                          F.lit(True).alias("_known"))
    j = cmds.join(b, "booking_id", "left")
    w_before = (Window.partitionBy("booking_id").orderBy("ts", "seq", "command_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    j = j.withColumn("_prior", F.count("*").over(w_before))
    applied = F.when(a == "cancel_booking", (F.col("initial") == "pending") & (F.col("_prior") == 0)).otherwise(True)
    j = j.withColumn("outcome", F.when(F.col("_known").isNull(), "unknown_booking")
                     .when(applied, "applied").otherwise("refused"))
    new_status = F.when(a == "approve_booking", "approved").when(a == "reject_booking", "rejected").otherwise("cancelled")
    j = j.withColumn("_set", F.when(F.col("outcome") == "applied", new_status))
    w_upto = (Window.partitionBy("booking_id").orderBy("ts", "seq", "command_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    j = (j.withColumn("status_after", F.coalesce(F.last("_set", ignorenulls=True).over(w_upto), F.col("initial")))
          .withColumn("_appr", F.last(F.when(a == "approve_booking", F.struct(F.col("p_by").alias("v"))),
                                      ignorenulls=True).over(w_upto))
          .withColumn("approved_by", F.when(F.col("_appr").isNotNull(), F.col("_appr.v")).otherwise(F.col("initial_by"))))
    report = j.select("command_id", "booking_id", "outcome",
                      F.when(F.col("outcome") != "unknown_booking", F.col("status_after")).alias("status_after"),
                      F.when(F.col("outcome") != "unknown_booking", F.col("approved_by")).alias("approved_by"))
    ok = j.filter(F.col("outcome") == "applied")
    last = ok.groupBy("booking_id").agg(
        F.max_by("_set", order_key()).alias("status"),
        F.max_by(F.struct(F.col("p_by").alias("by"), F.col("ts").alias("at")),
                 F.when(a == "approve_booking", order_key())).alias("appr"),
        F.max_by("p_reason", F.when(a == "reject_booking", order_key())).alias("reason"),
        F.count_if(a == "reject_booking").alias("_rej"))
    upd = last.select(F.col("booking_id").alias("id"), "status",
                      F.col("appr.by").alias("approved_by"), F.col("appr.at").alias("approved_at"),
                      F.col("reason").alias("rejection_reason"), F.col("appr").isNotNull().alias("_has_appr"),
                      (F.col("_rej") > 0).alias("_has_rej"))
    bk = t.bookings
    u = upd.select(F.col("id").alias("_k"), *[F.col(c).alias("_n_" + c) for c in
                                              ["status", "approved_by", "approved_at", "rejection_reason"]],
                   "_has_appr", "_has_rej")
    next_b = (bk.join(u, bk["id"] == u["_k"], "left")
              .withColumn("status", F.coalesce("_n_status", "status"))
              .withColumn("approved_by", F.when(F.col("_has_appr"), F.col("_n_approved_by")).otherwise(F.col("approved_by")))
              .withColumn("approved_at", F.when(F.col("_has_appr"), F.col("_n_approved_at")).otherwise(F.col("approved_at")))
              .withColumn("rejection_reason", F.when(F.col("_has_rej"), F.col("_n_rejection_reason"))
                          .otherwise(F.col("rejection_reason")))
              .select(*bk.columns))
    released = (ok.filter(a.isin("reject_booking", "cancel_booking"))
                .groupBy("equipment_id").agg(F.sum("quantity").alias("_rel")))
    e = t.equipment
    next_eq = (e.join(released.withColumnRenamed("equipment_id", "_eid"), e["id"] == F.col("_eid"), "left")
               .withColumn("available_quantity", (F.col("available_quantity") + F.coalesce("_rel", F.lit(0))).cast("int"))
               .select(*e.columns))
    return JobResult(report, tables={"bookings": next_b, "equipment": next_eq})


def open_returns(t: Tables) -> JobResult:
    """Open a pending inspection per returned booking; the booking becomes returning."""
    cmds = commands(t, ["open_return"]).select(
        "command_id", "ts", "seq", id_field("$.booking_id").alias("booking_id"),
        id_field("$.returned_by").alias("returned_by"), field("$.notes").alias("notes"))
    known = t.bookings.select(F.col("id").alias("booking_id"), F.lit(True).alias("_known"))
    j = cmds.join(known, "booking_id", "left")
    ok = F.col("_known").isNotNull()
    report = j.select("command_id", "booking_id", ok.alias("accepted"),
                      F.when(~ok, F.lit("unknown_booking")).alias("reason"),
                      F.when(ok, F.col("returned_by")).alias("returned_by"),
                      F.when(ok, F.lit("pending")).alias("status"),
                      F.when(ok, F.coalesce("notes", F.lit(""))).alias("notes"),
                      F.when(ok, F.col("ts")).alias("created_at"))
    acc = report.filter(F.col("accepted"))
    inspections = acc.select(_new_id(F.lit("booking_return_inspections"), "command_id").alias("id"), "booking_id",
                             "returned_by", "status", "notes", "created_at")
    ret = acc.groupBy("booking_id").agg(F.max("created_at").alias("updated_at")).select(
        F.col("booking_id").alias("id"), F.lit("returning").alias("status"), "updated_at")
    next_b = _apply_updates(t.bookings, ret, "id", ["status", "updated_at"])
    return JobResult(report, tables={"bookings": next_b}, appends={"booking_return_inspections": inspections},
                     rejects=report.filter(~F.col("accepted")).select("command_id", "booking_id", "reason"))


def inspect_returns(t: Tables) -> JobResult:
    """Record inspection results on each booking's latest inspection; bookings complete."""
    cmds = commands(t, ["inspect_return"]).select(
        "command_id", "ts", "seq", id_field("$.booking_id").alias("booking_id"), field("$.status").alias("p_status"),
        field("$.notes").alias("p_notes"), id_field("$.checked_by").alias("p_by"))
    latest = (t.booking_return_inspections.groupBy("booking_id")
              .agg(F.max_by(F.struct(F.col("id").alias("inspection_id"), F.col("notes").alias("o_notes"),
                                     F.col("checked_by").alias("o_by")),
                            F.struct("created_at", "id")).alias("i"))
              .select("booking_id", "i.*"))
    j = cmds.join(latest, "booking_id", "left")
    j = j.withColumn("reason", F.when(F.col("inspection_id").isNull(), "no_inspection")
                     .when(~F.coalesce(F.col("p_status").isin("completed", "issue_found"), F.lit(False)), "bad_status"))
    ok = j.filter(F.col("reason").isNull())
    w = (Window.partitionBy("inspection_id").orderBy("ts", "seq", "command_id")
         .rowsBetween(Window.unboundedPreceding, 0))
    ok = (ok.withColumn("notes", F.coalesce(F.last("p_notes", ignorenulls=True).over(w), F.col("o_notes")))
            .withColumn("checked_by", F.coalesce(F.last("p_by", ignorenulls=True).over(w), F.col("o_by"))))
    cols = ["command_id", "inspection_id", "accepted", "reason", "status", "notes", "checked_by", "checked_at"]
    acc = ok.select("command_id", "inspection_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                    F.col("p_status").alias("status"), "notes", "checked_by", F.col("ts").alias("checked_at"))
    rej = j.filter(F.col("reason").isNotNull()).select(
        "command_id", "inspection_id", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("notes"),
        F.lit(None).cast("bigint").alias("checked_by"), F.lit(None).cast("timestamp").alias("checked_at"))
    report = acc.unionByName(rej).select(*cols)
    last = (ok.groupBy("inspection_id").agg(F.max_by(F.struct(
        F.col("p_status").alias("status"), "notes", "checked_by", F.col("ts").alias("checked_at")),
        F.struct("ts", "seq", "command_id")).alias("x"))
        .select(F.col("inspection_id").alias("id"), "x.*"))
    next_i = _apply_updates(t.booking_return_inspections, last, "id", ["status", "notes", "checked_by", "checked_at"])
    done = ok.groupBy("booking_id").agg(F.max("ts").alias("updated_at")).select(
        F.col("booking_id").alias("id"), F.lit("completed").alias("status"), "updated_at")
    next_b = _apply_updates(t.bookings, done, "id", ["status", "updated_at"])
    return JobResult(report, tables={"booking_return_inspections": next_i, "bookings": next_b},
                     rejects=rej.select("command_id", "reason"))


def progress_maintenance(t: Tables) -> JobResult:
    """Start and complete work orders; completion frees the unit and the model."""
    a = F.col("action")
    cmds = commands(t, ["start_maintenance", "complete_maintenance"]).select(
        "command_id", "action", "ts", "seq", id_field("$.maintenance_id").alias("id"),
        field("$.notes").alias("p_notes"), field("$.cost", "decimal(10,2)").alias("p_cost"))
    m = t.maintenance_records.select("id", "notes", "cost", "completed_date", "unit_id", "equipment_id",
                                     F.lit(True).alias("_known"))
    j = cmds.join(m, "id", "left")
    ok = j.filter(F.col("_known").isNotNull())
    comp = a == "complete_maintenance"
    agg = ok.groupBy("id").agg(
        F.max_by(F.when(comp, "completed").otherwise("in-progress"), order_key()).alias("status"),
        F.max_by(utc_date("ts"), F.when(comp, order_key())).alias("p_date"),
        F.max_by("p_notes", F.when(comp & F.col("p_notes").isNotNull(), order_key())).alias("p_notes"),
        F.max_by("p_cost", F.when(comp & F.col("p_cost").isNotNull(), order_key())).alias("p_cost"),
        F.count("*").alias("commands"), F.max("ts").alias("updated_at"),
        F.first("notes").alias("notes"), F.first("cost").alias("cost"), F.first("completed_date").alias("cd"))
    report = agg.select("id", "status", F.coalesce("p_date", "cd").alias("completed_date"),
                        F.coalesce("p_notes", "notes").alias("notes"),
                        F.coalesce("p_cost", "cost").cast("decimal(10,2)").alias("cost"), "commands", "updated_at")
    next_m = _apply_updates(t.maintenance_records, report, "id",
                            ["status", "completed_date", "notes", "cost", "updated_at"])
    completed = ok.filter(comp)
    freed_units = completed.filter(F.col("unit_id").isNotNull()).select("unit_id", F.lit("available").alias("status")).distinct()
    next_u = set_unit_status(t, freed_units)
    models = completed.filter(F.col("equipment_id").isNotNull()).select(F.col("equipment_id").alias("id")).distinct()
    e = t.equipment
    next_e = (e.join(models.withColumn("_hit", F.lit(True)), "id", "left")
              .withColumn("status", F.when(F.col("_hit"), F.lit("available")).otherwise(F.col("status")))
              .select(*e.columns))
    rejects = j.filter(F.col("_known").isNull()).select("command_id", "id", F.lit("unknown_work_order").alias("reason"))
    return JobResult(report.drop("updated_at"), tables={"maintenance_records": next_m, "equipment_units": next_u,
                                                        "equipment": next_e}, rejects=rejects)
