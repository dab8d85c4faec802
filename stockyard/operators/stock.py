"""Stock and unit jobs: restocks, draws replay, unit adds and removals, deletions.

Each job returns a :class:`JobResult` whose ``tables`` are the next snapshots of the
tables it changes. Deltas are aggregated per entity first (partial aggregates) and
joined once to the table, so the join never sees more rows than there are
changed entities.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.commands import commands, field, id_field, is_integer
from stockyard.functions.scan import day_bucket, ordered_rank, running_sum_min
from stockyard.operators.result import JobResult
from stockyard.sources.tables import Tables


def _new_id(*parts) -> F.Column:
    """A deterministic positive bigint id from the given columns (re-runs give the same ids)."""
    return F.abs(F.xxhash64(*parts))


def restock_commands(t: Tables) -> DataFrame:
    """add_stock commands with their target item, quantity and whether they apply."""
    items = t.stock_items.select(F.col("id").alias("stock_item_id"), F.lit(True).alias("_known"))
    cmds = (commands(t, ["add_stock"])
            .select("command_id", "ts", "seq", "actor_id",
                    id_field("$.stock_item_id").alias("stock_item_id"),
                    F.when(is_integer("$.quantity"), field("$.quantity", "int")).alias("quantity"),
                    field("$.note").alias("note"), id_field("$.added_by").alias("added_by")))
    cmds = cmds.join(items, "stock_item_id", "left")
    return cmds.withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_stock_item"))
                   .when(F.col("quantity").isNull(), F.lit("bad_quantity"))).drop("_known")


def add_stock(t: Tables) -> JobResult:
    """Apply restocks: balances rise by the sum of applied quantities (no floor)."""
    cmds = restock_commands(t)
    applied = cmds.filter(F.col("reason").isNull())
    per_item = applied.groupBy("stock_item_id").agg(
        F.count("*").alias("commands"), F.sum("quantity").cast("bigint").alias("added"))
    s = t.stock_items
    report = (per_item.join(s.select(F.col("id").alias("stock_item_id"), F.col("quantity").alias("old")),
                            "stock_item_id")
              .select("stock_item_id", "commands", "added",
                      (F.col("old") + F.col("added")).cast("int").alias("quantity")))
    upd = report.select(F.col("stock_item_id").alias("_id"), F.col("quantity").alias("_q"),
                        F.col("added").alias("_added"))
    ts_max = applied.groupBy("stock_item_id").agg(F.max("ts").alias("_ts")).withColumnRenamed("stock_item_id", "_tid")
    nxt = (s.join(upd, s["id"] == upd["_id"], "left").join(ts_max, s["id"] == ts_max["_tid"], "left")
           .withColumn("quantity", F.coalesce("_q", "quantity"))
           .withColumn("updated_at", F.coalesce("_ts", "updated_at"))
           .select(*s.columns))
    ledger = applied.select(_new_id(F.lit("stock_additions"), "command_id").alias("id"), "stock_item_id",
                            F.col("quantity").alias("quantity_added"), "note", "added_by",
                            F.col("ts").alias("created_at"))
    rejects = cmds.filter(F.col("reason").isNotNull()).select("command_id", "stock_item_id", "quantity", "reason")
    return JobResult(report, tables={"stock_items": nxt}, appends={"stock_additions": ledger}, rejects=rejects)


def supply_draws(t: Tables) -> DataFrame:
    """Every stock draw of fulfil commands: one row per fulfilment of a supply line.

    A draw needs the fulfilment's line to belong to the command's request, be a
    supply line with a known stock item, and have a positive quantity.
    """
    cmds = (commands(t, ["fulfill"])
            .filter(F.col("request_id").isNotNull())
            .select("command_id", "ts", "seq", "request_id", "actor_id",
                    F.posexplode(F.try_variant_get(F.col("pv"), "$.fulfillments",
                                                   "array<struct<item_id:string,fulfilled_quantity:string>>"))
                     .alias("pos", "f")))
    cmds = cmds.select("command_id", "ts", "seq", "request_id", "actor_id", "pos",
                       F.when(F.col("f.item_id").rlike("^[0-9]+$"), F.col("f.item_id").cast("bigint")).alias("line_id"),
                       F.col("f.fulfilled_quantity").try_cast("int").alias("quantity"))
    lines = (t.user_request_items.filter(F.col("item_type") == "supply")
             .select(F.col("id").alias("line_id"), F.col("request_id").alias("_rid"), "stock_item_id")
             .dropDuplicates(["line_id"]))
    items = t.stock_items.select(F.col("id").alias("stock_item_id"))
    return (cmds.filter(F.col("quantity") > 0)
            .join(lines, "line_id")
            .filter(F.col("_rid") == F.col("request_id")).drop("_rid")
            .join(items, "stock_item_id", "left_semi"))


def fulfill_supplies(t: Tables, draws: DataFrame | None = None) -> JobResult:
    """Draw stock for supply lines: balance falls by the drawn total, floored at zero.

    ``draws`` are the rows of :func:`supply_draws` where a caller has stored them.
    """
    draws = supply_draws(t) if draws is None else draws
    per_item = draws.groupBy("stock_item_id").agg(F.count("*").alias("lines"),
                                                 F.sum("quantity").cast("bigint").alias("drawn"))
    s = t.stock_items
    report = (per_item.join(s.select(F.col("id").alias("stock_item_id"), F.col("quantity").alias("old")),
                            "stock_item_id")
              .select("stock_item_id", "lines", "drawn",
                      F.greatest(F.lit(0), F.col("old") - F.col("drawn")).cast("int").alias("quantity")))
    upd = report.select(F.col("stock_item_id").alias("_id"), F.col("quantity").alias("_q"))
    nxt_stock = (s.join(upd, s["id"] == upd["_id"], "left")
                 .withColumn("quantity", F.coalesce("_q", "quantity")).select(*s.columns))
    req_id = _new_id(F.lit("requisition"), "command_id", "pos")
    last_draw = (draws.groupBy("line_id")
                 .agg(F.max_by(F.struct("quantity", req_id.alias("requisition")), F.struct("ts", "seq", "pos")).alias("_last"))
                 .withColumnRenamed("line_id", "_lid"))
    li = t.user_request_items
    nxt_lines = (li.join(last_draw, li["id"] == last_draw["_lid"], "left")
                 .withColumn("fulfilled_quantity", F.coalesce("_last.quantity", "fulfilled_quantity"))
                 .withColumn("requisition_id", F.when(F.col("_lid").isNotNull(), F.col("_last.requisition"))
                             .otherwise(F.col("requisition_id")))
                 .select(*li.columns))
    requesters = t.user_requests.select(F.col("id").alias("request_id"), "user_id")
    requisitions = draws.join(requesters, "request_id", "left").select(
                                req_id.cast("string").alias("id"), "user_id",
                                "request_id", F.lit("approved").alias("status"), F.lit(None).cast("string").alias("notes"),
                                F.col("ts").alias("created_at"))
    requisition_items = draws.select(_new_id(F.lit("requisition_item"), "command_id", "pos").cast("string").alias("id"),
                                     req_id.cast("string").alias("requisition_id"), "line_id", "stock_item_id",
                                     "quantity", F.col("ts").alias("created_at"))
    return JobResult(report, tables={"stock_items": nxt_stock, "user_request_items": nxt_lines},
                     appends={"requisitions": requisitions, "requisition_items": requisition_items})


def balance_steps(t: Tables, draws: DataFrame | None = None) -> DataFrame:
    """Balance after each restock and draw, per stock item, in command order.

    With D the running sum of signed quantities (restocks +q, draws -q) and the
    opening balance B0, a draw floored at zero gives the closed form
    ``balance = D + max(B0, -min(D at draws so far))``. So the replay is a running
    sum and a running minimum: exact prefix scans computed per (item, day) and
    stitched across days, instead of a sequential fold per item. ``draws`` are the rows of
    :func:`supply_draws` where a caller has stored them.
    """
    restocks = (restock_commands(t).filter(F.col("reason").isNull())
                .select("command_id", "stock_item_id", F.lit(None).cast("bigint").alias("line_id"),
                        F.lit("restock").alias("kind"), "quantity", "ts", "seq", F.lit(0).alias("pos")))
    draws = (supply_draws(t) if draws is None else draws).select(
        "command_id", "stock_item_id", "line_id", F.lit("draw").alias("kind"), "quantity", "ts", "seq", "pos")
    events = (restocks.unionByName(draws)
              .withColumn("delta", F.when(F.col("kind") == "draw", -F.col("quantity")).otherwise(F.col("quantity"))
                          .cast("bigint"))
              .withColumn("is_draw", F.col("kind") == "draw"))
    order = [F.col("ts"), F.col("seq"), F.col("pos"), F.col("line_id")]
    scanned = running_sum_min(events, ["stock_item_id"], order, day_bucket("ts"), "delta", "is_draw")
    opening = t.stock_items.select(F.col("id").alias("stock_item_id"), F.col("quantity").alias("opening"))
    return (scanned.join(opening, "stock_item_id")
            .select("command_id", "ts", "seq", "pos", "stock_item_id", "line_id", "kind", F.col("quantity").cast("int").alias("quantity"),
                    (F.col("run_sum") + F.greatest(F.col("opening"), F.coalesce(-F.col("run_min"), F.col("opening"))))
                    .cast("int").alias("balance")))


def stock_balance_replay(t: Tables) -> DataFrame:
    """Balance after each restock and draw, per stock item."""
    return balance_steps(t).drop("ts", "seq", "pos")


def add_units(t: Tables) -> JobResult:
    """Add serial units: numbered after the model's highest unit_no, counters raised."""
    models = t.equipment.select(F.col("id").alias("equipment_id"), F.lit(True).alias("_known"))
    cmds = (commands(t, ["add_unit"])
            .select("command_id", "ts", "seq", id_field("$.equipment_id").alias("equipment_id"),
                    field("$.unit_code").alias("unit_code"), field("$.serial_number").alias("serial_number"))
            .join(models, "equipment_id", "left"))
    accepted = cmds.filter(F.col("_known").isNotNull())
    ranked = ordered_rank(accepted, ["equipment_id"], [F.col("ts"), F.col("seq"), F.col("command_id")],
                          day_bucket("ts"))
    top = t.equipment_units.groupBy("equipment_id").agg(F.max("unit_no").alias("_top"))
    numbered = (ranked.join(top, "equipment_id", "left")
                .withColumn("unit_no", (F.coalesce("_top", F.lit(0)) + F.col("rank")).cast("int")))
    report = (numbered.select("command_id", "equipment_id", F.lit(True).alias("accepted"),
                              F.lit(None).cast("string").alias("reason"), "unit_no", "unit_code",
                              "serial_number", F.lit("available").alias("status"))
              .unionByName(cmds.filter(F.col("_known").isNull()).select(
                  "command_id", "equipment_id", F.lit(False).alias("accepted"),
                  F.lit("unknown_equipment").alias("reason"), F.lit(None).cast("int").alias("unit_no"),
                  F.lit(None).cast("string").alias("unit_code"), F.lit(None).cast("string").alias("serial_number"),
                  F.lit(None).cast("string").alias("status"))))
    new_units = numbered.select(_new_id(F.lit("equipment_units"), "command_id").alias("id"), "equipment_id",
                                "unit_no", "unit_code", "serial_number", F.lit("available").alias("status"),
                                F.lit(0).cast("decimal(10,2)").alias("total_usage_hours"),
                                F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    units = t.equipment_units.unionByName(new_units, allowMissingColumns=True)
    added = numbered.groupBy("equipment_id").agg(F.count("*").alias("_n"))
    e = t.equipment
    nxt = (e.join(added.withColumnRenamed("equipment_id", "_eid"), e["id"] == F.col("_eid"), "left")
           .withColumn("quantity", (F.col("quantity") + F.coalesce("_n", F.lit(0))).cast("int"))
           .withColumn("available_quantity", (F.col("available_quantity") + F.coalesce("_n", F.lit(0))).cast("int"))
           .select(*e.columns))
    rejects = report.filter(~F.col("accepted")).select("command_id", "equipment_id", "reason")
    return JobResult(report, tables={"equipment_units": units, "equipment": nxt}, rejects=rejects,
                     created={"equipment_units": new_units})


def remove_units(t: Tables) -> JobResult:
    """Remove named units; each model's counters fall by what it lost, never below zero."""
    named = (commands(t, ["remove_unit"])
             .select(id_field("$.unit_id").alias("id")).filter(F.col("id").isNotNull()).distinct())
    u = t.equipment_units
    removed = u.join(named, "id", "left_semi")
    per_model = removed.groupBy("equipment_id").agg(
        F.count("*").alias("removed"), F.count_if(F.col("status") == "available").alias("removed_available"))
    e = t.equipment.select(F.col("id").alias("equipment_id"), F.col("quantity").alias("_q"),
                           F.col("available_quantity").alias("_a"))
    report = (per_model.join(e, "equipment_id")
              .select("equipment_id", "removed", "removed_available",
                      F.greatest(F.lit(0), F.col("_q") - F.col("removed")).cast("int").alias("quantity"),
                      F.greatest(F.lit(0), F.col("_a") - F.col("removed_available")).cast("int")
                      .alias("available_quantity")))
    upd = report.select(F.col("equipment_id").alias("_eid"), F.col("quantity").alias("_nq"),
                        F.col("available_quantity").alias("_na"))
    eq = t.equipment
    nxt_eq = (eq.join(upd, eq["id"] == upd["_eid"], "left")
              .withColumn("quantity", F.coalesce("_nq", "quantity"))
              .withColumn("available_quantity", F.coalesce("_na", "available_quantity"))
              .select(*eq.columns))
    return JobResult(report, tables={"equipment_units": u.join(named, "id", "left_anti"), "equipment": nxt_eq})


def delete_stock_items(t: Tables, ids: DataFrame) -> JobResult:
    """Delete stock items unless a request line still uses them."""
    ids = ids.select(F.col("id").cast("bigint")).filter(F.col("id").isNotNull()).distinct()
    known = t.stock_items.select("id", F.lit(True).alias("_known"))
    used = (t.user_request_items.filter(F.col("stock_item_id").isNotNull())
            .select(F.col("stock_item_id").alias("id")).distinct().withColumn("_used", F.lit(True)))
    report = (ids.join(known, "id", "left").join(used, "id", "left")
              .select("id", F.when(F.col("_known").isNull(), "missing")
                      .when(F.col("_used").isNotNull(), "refused").otherwise("deleted").alias("outcome")))
    gone = report.filter(F.col("outcome") == "deleted").select("id")
    return JobResult(report, tables={"stock_items": t.stock_items.join(gone, "id", "left_anti")})


# Columns that keep a user from being deleted while they reference it.
USER_REFERENCES = [
    ("bookings", "approved_by"), ("user_requests", "approved_by"), ("user_requests", "fulfilled_by"),
    ("maintenance_records", "technician_id"), ("booking_return_inspections", "returned_by"),
    ("booking_return_inspections", "checked_by"), ("stock_additions", "added_by"),
]


def delete_users(t: Tables, ids: DataFrame) -> JobResult:
    """Delete users, cascading their bookings and requests, unless they are referenced."""
    ids = ids.select(F.col("id").cast("bigint")).filter(F.col("id").isNotNull()).distinct()
    known = t.users.select("id", F.lit(True).alias("_known"))
    refs = None
    for table, column in USER_REFERENCES:
        r = t[table].filter(F.col(column).isNotNull()).select(F.col(column).alias("id"))
        refs = r if refs is None else refs.unionByName(r)
    refs = refs.distinct().withColumn("_blocked", F.lit(True))
    bookings = t.bookings.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("_b"))
    reqs = t.user_requests.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias("_r"))
    outcome = (F.when(F.col("_known").isNull(), "missing")
               .when(F.col("_blocked").isNotNull(), "blocked").otherwise("deleted"))
    report = (ids.join(known, "id", "left").join(refs, "id", "left")
              .join(bookings, "id", "left").join(reqs, "id", "left")
              .withColumn("outcome", outcome)
              .select("id", "outcome",
                      F.when(F.col("outcome") == "deleted", F.coalesce("_b", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("bookings_removed"),
                      F.when(F.col("outcome") == "deleted", F.coalesce("_r", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("requests_removed")))
    gone = report.filter(F.col("outcome") == "deleted").select("id")
    gone_uid = gone.withColumnRenamed("id", "user_id")
    reqs_left = t.user_requests.join(gone_uid, "user_id", "left_anti")
    gone_reqs = t.user_requests.join(gone_uid, "user_id", "left_semi").select(F.col("id").alias("request_id"))
    return JobResult(report, tables={
        "users": t.users.join(gone, "id", "left_anti"),
        "bookings": t.bookings.join(gone_uid, "user_id", "left_anti"),
        "user_requests": reqs_left,
        "user_request_items": t.user_request_items.join(gone_reqs, "request_id", "left_anti"),
    })


def delete_equipment(t: Tables, ids: DataFrame) -> JobResult:
    """Delete models and their units; bookings, work orders and lines keep their rows
    with the model key set to NULL."""
    ids = ids.select(F.col("id").cast("bigint")).filter(F.col("id").isNotNull()).distinct()
    known = t.equipment.select("id", F.lit(True).alias("_known"))

    def count_by(table, name):
        return t[table].groupBy(F.col("equipment_id").alias("id")).agg(F.count("*").alias(name))

    report = (ids.join(known, "id", "left")
              .join(count_by("equipment_units", "_u"), "id", "left")
              .join(count_by("bookings", "_b"), "id", "left")
              .join(count_by("maintenance_records", "_m"), "id", "left")
              .join(count_by("user_request_items", "_l"), "id", "left")
              .withColumn("outcome", F.when(F.col("_known").isNull(), "missing").otherwise("deleted")))
    cnt = lambda c: F.when(F.col("outcome") == "deleted", F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint")
    report = report.select("id", "outcome", cnt("_u").alias("units_deleted"), cnt("_b").alias("bookings_detached"),
                           cnt("_m").alias("maintenance_detached"), cnt("_l").alias("lines_detached"))
    gone = ids.join(known, "id").select(F.col("id").alias("_gone"))

    def detach(table):
        # Rows without a model stay out of the join, which would bring them all to one task.
        df = t[table]
        linked = df.filter(F.col("equipment_id").isNotNull())
        return (linked.join(gone, linked["equipment_id"] == gone["_gone"], "left")
                .withColumn("equipment_id", F.when(F.col("_gone").isNull(), F.col("equipment_id")))
                .select(*df.columns)
                .unionByName(df.filter(F.col("equipment_id").isNull())))

    return JobResult(report, tables={
        "equipment": t.equipment.join(gone, t.equipment["id"] == gone["_gone"], "left_anti"),
        "equipment_units": t.equipment_units.join(gone, t.equipment_units["equipment_id"] == gone["_gone"], "left_anti"),
        "bookings": detach("bookings"),
        "maintenance_records": detach("maintenance_records"),
        "user_request_items": detach("user_request_items"),
    })


def assign_stock_codes(t: Tables, new_items: DataFrame, order_col: str = "created_at") -> DataFrame:
    """Give new stock items codes after the highest numeric ``ST`` code, in ``order_col`` order.

    Codes are ``ST`` plus the number padded to at least three digits (never cut);
    numbering is dense and continues from the stored maximum, computed per day of
    ``order_col`` in parallel with per-day offsets.
    """
    from stockyard.functions.columns import padded
    from stockyard.operators.reports import next_stock_code
    top = next_stock_code(t).select("max_number").scalar()
    ranked = ordered_rank(new_items, [], [F.col(order_col), F.col("name")],
                          F.unix_date(F.to_date(F.col(order_col))))
    return ranked.withColumn("code", F.concat(F.lit("ST"), padded(F.coalesce(top, F.lit(0)) + F.col("rank"), 3))) \
                 .drop("rank")
