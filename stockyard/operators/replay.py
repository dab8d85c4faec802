"""Mixed workflow commands applied in ``(ts, seq)`` order, all tables at once.

The result is that of applying the commands one at a time, but nothing is applied one at a
time: every kind of entity gets its own timeline, and later timelines read earlier ones.

1. Requests: which commands take effect (a deleted request takes none, a closed or
   backloaded one cannot be cancelled), and the status each one leaves.
2. Request lines: the units and the booking a line holds whenever a command uses them.
3. Bookings and their inspections.
4. Units: the status after every event, and by how much each event changes the number of
   available units of the model.
5. Models: cached counters. Whether a booking fits depends on all that happened to the model
   before, so this is a fold over its sorted events, with a few numbers as its state.

Numbers of manifests and units are never given twice within one batch, even when the newest
numbered row is removed in between.

Tables and commands are large, so each timeline moves them over the network once: events and
rows meet by the key of the larger table, and later steps group by keys that contain it.
"""
from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockyard.functions.commands import commands, field, id_field, json_kind, json_text, order_key, parse_payload
from stockyard.functions.scan import day_bucket, ordered_rank
from stockyard.operators import bookings, intake, requests, stock
from stockyard.operators.requests import BACKLOAD_RECORD_FIELDS, REVISED_FIELDS, to_ntz
from stockyard.operators.timeline import STATUS_AFTER
from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables, conform

# Executors need not have this package installed: ship the fold with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_ACTIONS = [*STATUS_AFTER, "delete_request", "revise_manifest", "record_backload"]
BOOKING_ACTIONS = ["approve_booking", "reject_booking", "cancel_booking", "open_return", "inspect_return"]
Keep = Callable[[DataFrame, str], DataFrame]


def _windows(*key: str) -> tuple[WindowSpec, WindowSpec]:
    """All events of a key before the current one, and those up to and including it."""
    w = Window.partitionBy(*key).orderBy("ts", "seq", "pos")
    return w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, 0)


def _latest(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def _last(value: Column, when: Column) -> Column:
    """Value of the latest command where ``when`` holds; wrap it in a struct to keep NULLs."""
    return F.max_by(value, F.when(when, order_key()))


def request_steps(t: Tables) -> DataFrame:
    """One row per request command: whether it takes effect, and the request as it found it.

    The command itself is kept too, so that later steps need not look up which ones take effect.
    """
    a = F.col("action")
    cmds = commands(t, REQUEST_ACTIONS)
    named = cmds.select("request_id")
    known = t.user_requests.join(named, t.user_requests["id"] == named["request_id"], "left_semi").select(
        F.col("id").alias("request_id"), "type", "user_id", F.col("status").alias("stored"),
        F.col("purpose").alias("stored_purpose"), F.col("fulfilled_by").alias("stored_by"),
        (F.coalesce("backload_doc_no", F.lit("")) != "").alias("was_backloaded"), F.lit(True).alias("known"),
    ).dropDuplicates(["request_id"])
    found = cmds.select(
        "command_id", "request_id", "ts", "seq", F.lit(0).alias("pos"), "action", "actor_id", "payload",
        F.when(a == "fulfill", F.struct(id_field("$.fulfilled_by").alias("v"))).alias("by"),
        F.when(a == "revise_manifest", field("$.manifest.purpose")).alias("purpose"),
    ).join(known, "request_id", "left")
    before, _ = _windows("request_id")
    sets = F.create_map(*[F.lit(x) for pair in STATUS_AFTER.items() for x in pair])
    closed = ["cancelled", "completed"]
    steps = (found.filter("known")
             .withColumn("backloaded", F.col("was_backloaded") | (F.count_if(a == "record_backload").over(before) > 0))
             .withColumn("gone", F.count_if((a == "delete_request") & ~F.col("backloaded")).over(before) > 0)
             .withColumn("sets", F.when((a == "receive") & (F.col("type") == "supply"), "completed").otherwise(sets[a]))
             .withColumn("set_before", _latest(F.when(F.col("sets").isNotNull(), F.col("sets")), before)))
    # A cancel right after another one finds the request closed or backloaded, whatever became of the first.
    is_open = ~F.coalesce("set_before", "stored", F.lit("cancelled")).isin(closed)
    steps = (steps.withColumn("refused", F.when(a == "cancel_request", F.col("backloaded") | ~is_open)
                              .when(a == "delete_request", F.col("backloaded")).otherwise(False))
             .withColumn("status_before", F.coalesce(_latest(F.when(~F.col("refused"), F.col("sets")), before), "stored"))
             .withColumn("by_before", _latest(F.col("by"), before))
             .withColumn("approved_by", F.when(F.col("by_before").isNotNull(), F.col("by_before.v")).otherwise(F.col("stored_by")))
             .withColumn("purpose", F.when(a == "receive", F.coalesce(_latest(F.col("purpose"), before), "stored_purpose")))
             .withColumn("outcome", F.when(F.col("gone"), "unknown_request").when(F.col("refused"), "refused").otherwise("applied")))
    columns = ["command_id", "request_id", "ts", "seq", "action", "outcome", "sets", "status_before", "user_id",
               "approved_by", "purpose", "actor_id", "payload"]
    unknown = found.filter(F.col("known").isNull()).withColumn("outcome", F.lit("unknown_request"))
    return steps.select(columns).unionByName(unknown.select(*columns[:6]), allowMissingColumns=True)


def next_requests(t: Tables, steps: DataFrame, manifests: DataFrame, keep: Keep) -> DataFrame:
    """Requests after the applied commands of ``steps``; ``manifests`` are new ones that need a number."""
    a = F.col("action")
    is_object = lambda path: F.coalesce(json_kind(path).startswith("OBJECT"), F.lit(False))
    cmds = (parse_payload(steps.filter(F.col("outcome") == "applied")
                          .select("command_id", "request_id", "ts", "seq", "action", "payload", "sets").repartition("request_id"))
            .withColumn("revises", (a == "revise_manifest") & is_object("$.manifest"))
            .withColumn("records", (a == "record_backload") & is_object("$.backload")))
    revises, fulfils, records = F.col("revises"), a == "fulfill", F.col("records")
    given = lambda value, when: _last(value, when & value.isNotNull())
    of_fulfilment = ["to", "attn", "carrier", "truck"]
    changed = cmds.groupBy(F.col("request_id").alias("_id")).agg(
        _last(F.col("sets"), F.col("sets").isNotNull()).alias("_status"),
        F.max(F.when(F.col("sets").isNotNull() | revises | records, F.col("ts"))).alias("_at"),
        _last(F.struct(id_field("$.approved_by").alias("by"), to_ntz("ts").alias("at")), a == "approve_request").alias("_approval"),
        _last(F.struct(field("$.reason").alias("v")), a == "reject_request").alias("_rejection"),
        _last(F.struct(json_text("$.return_notes").alias("v")), a == "start_return").alias("_notes"),
        _last(F.struct(id_field("$.fulfilled_by").alias("by"), to_ntz("ts").alias("at")), fulfils).alias("_fulfilment"),
        _last(F.struct(*[field(f"$.manifest.{f}").alias(f) for f in of_fulfilment]), fulfils | revises).alias("_sent"),
        _last(F.struct(*[field(f"$.manifest.{f}").alias(f) for f in REVISED_FIELDS]), revises).alias("_revised"),
        given(field("$.manifest.purpose"), revises).alias("_purpose"),
        given(field("$.manifest.end_date").try_cast("date"), revises).alias("_end"),
        F.count_if(revises).alias("_revisions"),
        *[given(field(f"$.backload.{f}").try_cast("date") if f == "date" else field(f"$.backload.{f}"), records)
          .alias(f"_backload_{f}") for f in BACKLOAD_RECORD_FIELDS],
        F.count_if(a == "delete_request").alias("_deletions"))
    unnumbered = t.user_requests.filter(F.col("manifest_seq_no").isNull()).select(F.col("id").alias("request_id"))
    numbering = (cmds.filter(fulfils | revises).select("request_id", "ts", "seq", "action")
                 .unionByName(manifests.select("request_id", "ts", "seq", F.lit("direct_manifest").alias("action")))
                 .join(unnumbered, "request_id", "left_semi")
                 .groupBy("request_id").agg(F.min(F.struct("ts", "seq", "action")).alias("first")).select("request_id", "first.*"))
    numbers = keep(requests.number_manifests(numbering, t).select(
        F.col("request_id").alias("_nid"), F.col("manifest_seq_no").alias("_seq"),
        *[F.when(a != "revise_manifest", F.col(f"manifest_{f}")).alias(f"_{f}") for f in ["doc_no", "ref"]]), "manifest_numbers")
    backloads = keep(requests.assign_backload_numbers(t).report.filter("assigned")
                     .select(F.col("request_id").alias("_bid"), F.col("backload_doc_no").alias("_new_backload")), "backload_numbers")
    r = t.user_requests
    replaced = {
        "status": F.coalesce("_status", "status"), "updated_at": F.coalesce(to_ntz("_at"), "updated_at"),
        "purpose": F.coalesce("_purpose", "purpose"), "end_date": F.coalesce("_end", "end_date"),
        "manifest_seq_no": F.coalesce("manifest_seq_no", "_seq"),
        "manifest_rev_no": F.when(F.col("_revisions") > 0, F.coalesce("manifest_rev_no", F.lit(0)) + F.col("_revisions"))
                            .otherwise(F.col("manifest_rev_no")).cast("int"),
    }
    for column, change, value in [("approved_by", "_approval", "by"), ("approved_at", "_approval", "at"),
                                  ("rejected_reason", "_rejection", "v"), ("return_notes", "_notes", "v"),
                                  ("fulfilled_by", "_fulfilment", "by"), ("fulfilled_at", "_fulfilment", "at")]:
        replaced[column] = F.when(F.col(change).isNotNull(), F.col(f"{change}.{value}")).otherwise(F.col(column))
    for f in REVISED_FIELDS:
        column, change = f"manifest_{f}", "_sent" if f in of_fulfilment else "_revised"
        value = F.col(f"{change}.{f}")
        kept = F.coalesce(f"_{f}", column) if f in ("doc_no", "ref") else F.col(column)
        replaced[column] = F.when(F.col(change).isNotNull(), value.try_cast("date") if f == "date" else value).otherwise(kept)
    for f in BACKLOAD_RECORD_FIELDS:
        replaced[f"backload_{f}"] = F.coalesce(f"_backload_{f}", *(["_new_backload"] if f == "doc_no" else []), f"backload_{f}")
    return (r.join(changed, r["id"] == F.col("_id"), "left").join(numbers, r["id"] == F.col("_nid"), "left")
            .join(backloads, r["id"] == F.col("_bid"), "left").filter(F.coalesce("_deletions", F.lit(0)) == 0)
            .select([replaced.get(c, F.col(c)).alias(c) for c in r.columns]))


def line_steps(t: Tables, steps: DataFrame) -> DataFrame:
    """Every event on a request line, with the units and the booking it holds after the event.

    ``filled`` is the number of units in the last fulfilment so far, ``damaged`` those of the line's
    units that a completion finds damaged, and ``latest`` marks the last event of each line.
    """
    lines = t.user_request_items.select(
        F.col("id").alias("line_id"), "request_id", "item_type", "equipment_id", F.col("unit_ids").alias("stored_units"),
        F.col("booking_id").alias("stored_booking"))
    a, equipment = F.col("action"), F.col("item_type") == "equipment"
    applied = steps.filter(F.col("outcome") == "applied")
    filled = (requests.fulfilment_entries(parse_payload(applied.filter(a == "fulfill"))).filter(F.size("unit_ids") > 0)
              .withColumnRenamed("line_id", "filled_line").withColumn("action", F.lit("fulfill")))
    result_type = "array<struct<unit_id:string,condition:string>>"
    used = (parse_payload(applied.filter(a.isin("receive", "complete", "cancel_request", "delete_request")))
            .withColumn("results", F.when(a == "complete", F.try_variant_get(F.col("pv"), "$.results", result_type)))
            .select("command_id", "request_id", "ts", "seq", F.lit(0).alias("pos"), "action", "status_before", "user_id",
                    "approved_by", "purpose", _damaged(F.col("results")).alias("damaged")))
    # A fulfilment names its line; other commands concern all lines of the request. Repeated lines count once.
    events = (used.unionByName(filled, allowMissingColumns=True).join(lines, "request_id")
              .filter((a != "fulfill") | (equipment & (F.col("filled_line") == F.col("line_id")))).drop("filled_line")
              .repartition("request_id").dropDuplicates(["request_id", "line_id", "command_id", "pos"]))
    before, so_far = _windows("request_id", "line_id")
    opens = (a == "receive") & equipment & (F.size("units") > 0)
    following = F.lead(F.lit(True)).over(Window.partitionBy("request_id", "line_id").orderBy("ts", "seq", "pos"))
    return (events.withColumn("units", F.coalesce(_latest(F.col("unit_ids"), so_far), "stored_units"))
            .withColumn("opened", F.when(opens, stock._new_id(F.lit("bookings"), "command_id", "line_id")))
            .withColumn("booking_id", F.coalesce(_latest(F.col("opened"), so_far), "stored_booking"))
            .withColumn("filled", _latest(F.when(a == "fulfill", F.size("unit_ids")), so_far))
            .withColumn("damaged", F.array_intersect("damaged", "units"))
            .withColumn("latest", following.isNull()).drop("stored_units", "stored_booking"))


def _damaged(results: Column) -> Column:
    """Ids of the units whose first result is "damaged"."""
    ids = F.transform(results, lambda r: F.when(r["unit_id"].rlike("^[0-9]+$"), r["unit_id"].try_cast("bigint")))
    first = lambda r, i: (r["condition"] == "damaged") & (F.array_position(ids, F.element_at(ids, i + 1)) == i + 1)
    return F.transform(F.filter(results, first), lambda r: r["unit_id"].try_cast("bigint"))


def next_lines(t: Tables, line_log: DataFrame, draws: DataFrame) -> DataFrame:
    """Request lines after all fulfilments and hand-overs; those of deleted requests are gone."""
    held = line_log.filter("latest").select(F.col("line_id").alias("_id"), F.struct("units", "booking_id").alias("_held"),
                                            F.col("filled").alias("_filled"), (F.col("action") == "delete_request").alias("_deleted"))
    drawn = draws.groupBy(F.col("line_id").alias("_sid")).agg(F.max_by(F.struct(
        "quantity", stock._new_id(F.lit("requisition"), "command_id", "pos").alias("requisition")), F.struct("ts", "seq", "pos")).alias("_drawn"))
    li = t.user_request_items
    replaced = {
        "unit_ids": F.when(F.col("_held").isNotNull(), F.col("_held.units")).otherwise(F.col("unit_ids")),
        "booking_id": F.coalesce("_held.booking_id", "booking_id"),
        "fulfilled_quantity": F.coalesce("_filled", "_drawn.quantity", "fulfilled_quantity"),
        "requisition_id": F.coalesce("_drawn.requisition", "requisition_id"),
    }
    return (li.join(held, li["id"] == F.col("_id"), "left").join(drawn, li["id"] == F.col("_sid"), "left")
            .filter(~F.coalesce("_deleted", F.lit(False))).select([replaced.get(c, F.col(c)).alias(c) for c in li.columns]))


def booking_steps(t: Tables, line_log: DataFrame) -> DataFrame:
    """Every event on a booking of ``t``: its outcome, the status it sets, the inspection it concerns."""
    a = F.col("action")
    cmds = commands(t, BOOKING_ACTIONS).select(
        "command_id", "ts", "seq", F.lit(0).alias("pos"), "action", id_field("$.booking_id").alias("booking_id"),
        F.when(a == "approve_booking", F.struct(id_field("$.approved_by").alias("by"), F.col("ts").alias("at"))).alias("approval"),
        field("$.reason").alias("reason"), field("$.status").alias("result"), field("$.notes").alias("notes"),
        id_field("$.returned_by").alias("returned_by"), id_field("$.checked_by").alias("checked_by"))
    closed = (line_log.filter((a == "complete") & F.col("booking_id").isNotNull())
              .select("command_id", "ts", "seq", F.lit(0).alias("pos"), "action", "booking_id").distinct())
    known = t.bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("stored"), "equipment_id",
                              "quantity", F.lit(True).alias("known"))
    latest = t.booking_return_inspections.groupBy("booking_id").agg(
        F.max(F.struct("created_at", "id")).alias("stored_inspection"))
    events = cmds.unionByName(closed, allowMissingColumns=True).join(known, "booking_id", "left").join(latest, "booking_id", "left")
    unknown = events.filter(F.col("known").isNull() & (a != "complete")).withColumn("outcome", F.lit("unknown_booking"))
    before, so_far = _windows("booking_id")
    opened = F.when(a == "open_return", F.struct(F.col("ts").alias("created_at"),
                                                stock._new_id(F.lit("booking_return_inspections"), "command_id").alias("id")))
    bad_result = ~F.coalesce(F.col("result").isin("completed", "issue_found"), F.lit(False))
    found = (events.filter("known").withColumn("inspection", F.greatest(F.max(opened).over(so_far), "stored_inspection"))
             .withColumn("problem", F.when(a == "inspect_return", F.when(F.col("inspection").isNull(), "no_inspection")
                                           .when(bad_result, "bad_status")))
             # Nothing sets a booking back to pending, so it is pending until the first event that counts.
             .withColumn("touched", F.count_if(F.col("problem").isNull()).over(before) > 0))
    pending = F.coalesce(F.col("stored") == "pending", F.lit(False)) & ~F.col("touched")
    found = found.withColumn("outcome", F.coalesce("problem", F.when((a == "cancel_booking") & ~pending, "refused"), F.lit("applied")))
    sets = (F.when(a == "approve_booking", "approved").when(a == "reject_booking", "rejected")
            .when(a == "cancel_booking", "cancelled").when(a == "open_return", "returning").otherwise("completed"))
    return (found.unionByName(unknown, allowMissingColumns=True)
            .withColumn("sets", sets).withColumn("inspection_id", F.col("inspection.id")))


def next_bookings(t: Tables, log: DataFrame) -> DataFrame:
    """Bookings after the applied events of ``log``."""
    a = F.col("action")
    changed = log.filter(F.col("outcome") == "applied").groupBy(F.col("booking_id").alias("_id")).agg(
        F.max_by("sets", order_key()).alias("_status"), _last(F.col("approval"), a == "approve_booking").alias("_approval"),
        _last(F.struct(F.col("reason").alias("v")), a == "reject_booking").alias("_rejection"),
        F.max(F.when(a.isin("open_return", "inspect_return"), F.col("ts"))).alias("_at"))
    b = t.bookings
    replaced = {"status": F.coalesce("_status", "status"), "updated_at": F.coalesce("_at", "updated_at")}
    for column, change, value in [("approved_by", "_approval", "by"), ("approved_at", "_approval", "at"),
                                  ("rejection_reason", "_rejection", "v")]:
        replaced[column] = F.when(F.col(change).isNotNull(), F.col(f"{change}.{value}")).otherwise(F.col(column))
    return b.join(changed, b["id"] == F.col("_id"), "left").select([replaced.get(c, F.col(c)).alias(c) for c in b.columns])


def next_inspections(t: Tables, log: DataFrame) -> DataFrame:
    """Return inspections, opened and judged by the applied events of ``log``."""
    a, applied = F.col("action"), log.filter(F.col("outcome") == "applied")
    opened = applied.filter(a == "open_return").select(
        stock._new_id(F.lit("booking_return_inspections"), "command_id").alias("id"), "booking_id", "returned_by",
        F.lit("pending").alias("status"), F.coalesce("notes", F.lit("")).alias("notes"), F.col("ts").alias("created_at"))
    judged = applied.filter(a == "inspect_return").groupBy(F.col("inspection_id").alias("_id")).agg(
        F.max_by(F.struct("result", "ts"), order_key()).alias("_last"),
        _last(F.col("notes"), F.col("notes").isNotNull()).alias("_notes"),
        _last(F.col("checked_by"), F.col("checked_by").isNotNull()).alias("_by"))
    i = t.booking_return_inspections.unionByName(opened, allowMissingColumns=True)
    replaced = {"status": F.coalesce("_last.result", "status"), "notes": F.coalesce("_notes", "notes"),
                "checked_by": F.coalesce("_by", "checked_by"), "checked_at": F.coalesce("_last.ts", "checked_at")}
    return i.join(judged, i["id"] == F.col("_id"), "left").select([replaced.get(c, F.col(c)).alias(c) for c in i.columns])


def unit_steps(t: Tables, line_log: DataFrame, entries: DataFrame, added: DataFrame) -> DataFrame:
    """Every event on a unit, in order, until the unit is removed.

    ``change`` is what the event adds to the model's number of available units. Events of
    requests and manifests make the model's cached counter equal that number (``recount``).
    ``owned`` is 1 where the event makes the unit.
    """
    a = F.col("action")
    of_lines = (line_log.filter((F.col("item_type") == "equipment") | a.isin("cancel_request", "delete_request"))
                .filter(~((a == "delete_request") & F.coalesce(F.col("status_before") == "cancelled", F.lit(False))))
                .select("command_id", "ts", "seq", "action", "damaged",
                        F.explode(F.when(a == "fulfill", F.col("unit_ids")).otherwise(F.col("units"))).alias("unit_id"))
                .withColumn("status", F.when(a == "fulfill", "reserved").when(a == "receive", "booked")
                            .when(F.array_contains("damaged", F.col("unit_id")), "maintenance").otherwise("available")))
    listed = entries.filter(F.col("resolution") != "unknown").select(
        "command_id", "ts", "seq", "unit_id", F.lit("direct_manifest").alias("action"), F.lit("reserved").alias("status"),
        (F.col("resolution") == "new_unit").cast("int").alias("owned"))
    orders = t.maintenance_records.select("id", "unit_id")
    repaired = (commands(t, ["complete_maintenance"]).select("command_id", "ts", "seq", "action", id_field("$.maintenance_id").alias("id"))
                .join(orders, "id").drop("id").withColumn("status", F.lit("available")))
    new = added.select("command_id", "ts", "seq", F.col("id").alias("unit_id"), F.lit("add_unit").alias("action"),
                       F.lit("available").alias("status"), F.lit(1).alias("owned"))
    removed = commands(t, ["remove_unit"]).select("command_id", "ts", "seq", "action", id_field("$.unit_id").alias("unit_id"),
                                                  F.lit(None).cast("string").alias("status"))
    # A unit can be on several lines of one request.
    events = _union(of_lines.drop("damaged"), listed, repaired, new, removed).fillna(0, ["owned"]).repartition("unit_id").distinct()
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id", F.col("status").alias("stored"))
    before, _ = _windows("unit_id")
    is_available = lambda c: F.coalesce(c == "available", F.lit(False)).cast("int")
    return (events.withColumn("pos", F.lit(0)).join(units, "unit_id")
            .withColumn("gone", F.count_if(a == "remove_unit").over(before) > 0)
            .withColumn("was", F.when(a != "add_unit", F.coalesce(_latest(F.col("status"), before), "stored")))
            .filter(~F.col("gone"))
            .withColumn("change", is_available(F.col("status")) - is_available(F.col("was")))
            .withColumn("recount", ~a.isin("add_unit", "remove_unit", "complete_maintenance")))


def new_units(t: Tables, entries: DataFrame, added: DataFrame, made: DataFrame) -> DataFrame:
    """Units that commands add or manifests make, numbered together in order after each model's highest number."""
    births = (entries.filter(F.col("resolution") == "new_unit")
              .select("equipment_id", "ts", "seq", "item_position", "unit_position", F.col("unit_id").alias("id"))
              .unionByName(added.select("equipment_id", "ts", "seq", F.lit(0).alias("item_position"),
                                        F.lit(0).alias("unit_position"), "id")))
    order = [F.col(c) for c in ("ts", "seq", "item_position", "unit_position")]
    top = t.equipment_units.groupBy("equipment_id").agg(F.max("unit_no").alias("top"))
    numbers = (ordered_rank(births, ["equipment_id"], order, day_bucket("ts")).join(top, "equipment_id", "left")
               .select("id", (F.coalesce("top", F.lit(0)) + F.col("rank")).cast("int").alias("unit_no")))
    return made.drop("unit_no").join(numbers, "id").select(*t.equipment_units.columns)


def next_units(t: Tables, log: DataFrame) -> DataFrame:
    """Units with the status their last event gave them, without the removed ones."""
    last = log.groupBy(F.col("unit_id").alias("_id")).agg(
        F.max_by(F.struct("action", "status"), order_key()).alias("_last"))
    u = t.equipment_units
    return (u.join(last, u["id"] == F.col("_id"), "left").filter(F.coalesce(F.col("_last.action"), F.lit("")) != "remove_unit")
            .withColumn("status", F.coalesce("_last.status", "status")).select(*u.columns))


COUNTED = "equipment_id long, command_id string, accepted boolean, available int, quantity int"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the counters of models whose events arrive sorted; see :func:`model_steps`.

    Yields a row per booking order and one with the final counters per model. The state is a few
    numbers, and the ids of refused bookings that later commands name.
    """
    names = ["equipment_id", "command_id", "accepted", "available", "quantity"]
    model, units, available, quantity, refused = None, 0, 0, 0, set()
    for events in batches:
        out = []
        for e in events.itertuples(index=False):
            if e.equipment_id != model:
                if model is not None:
                    out.append((model, None, None, available, quantity))
                model, units, available, quantity, refused = e.equipment_id, e.units, e.available, e.quantity, set()
            units += e.change
            quantity = max(0, quantity - 1) if e.kind == "remove" else quantity + e.owned
            if e.kind == "recount":
                available = units
            elif e.kind == "add":
                available += 1
            elif e.kind == "remove":
                available = max(0, available + e.change)
            elif e.kind == "release" and e.booking_id not in refused:
                available += e.amount
            elif e.kind == "book":
                accepted = e.amount <= available
                if accepted:
                    available -= e.amount
                elif e.named:
                    refused.add(e.booking_id)
                out.append((model, e.command_id, accepted, available, quantity))
        yield pd.DataFrame(out, columns=names)
    if model is not None:
        yield pd.DataFrame([(model, None, None, available, quantity)], columns=names)


def model_steps(t: Tables, unit_log: DataFrame, orders: DataFrame, booking_log: DataFrame) -> DataFrame:
    """Counters of every model with events, and which booking orders fit (``t`` holds the state before the batch)."""
    a = F.col("action")
    kind = (F.when(F.col("recount"), "recount").when(a == "add_unit", "add").when(a == "remove_unit", "remove").otherwise("repair"))
    of_units = unit_log.select("equipment_id", "ts", "seq", "command_id", kind.alias("kind"), "change", "owned")
    named = booking_log.select("booking_id", F.lit(True).alias("named")).distinct()
    booked = orders.join(named, "booking_id", "left").select(
        "equipment_id", "ts", "seq", "command_id", F.lit("book").alias("kind"), F.col("quantity").alias("amount"), "booking_id", "named")
    released = (booking_log.filter((F.col("outcome") == "applied") & a.isin("reject_booking", "cancel_booking"))
                .select("equipment_id", "ts", "seq", "command_id", F.lit("release").alias("kind"),
                        F.col("quantity").alias("amount"), "booking_id"))
    events = (of_units.unionByName(booked, allowMissingColumns=True).unionByName(released, allowMissingColumns=True)
              .fillna(0, ["change", "owned", "amount", "booking_id"]).fillna(False, ["named"]))
    free = t.equipment_units.groupBy("equipment_id").agg(F.count_if(F.col("status") == "available").alias("units"))
    start = (t.equipment.select(F.col("id").alias("equipment_id"), F.col("available_quantity").alias("available"), "quantity")
             .join(free, "equipment_id", "left").fillna(0))
    return (events.join(start, "equipment_id").repartition("equipment_id")
            .sortWithinPartitions("equipment_id", "ts", "seq", "command_id").mapInPandas(_count, COUNTED))


def next_equipment(t: Tables, model_log: DataFrame) -> DataFrame:
    """Models with their final counters, moved by backloads and available again after maintenance."""
    counted = model_log.filter(F.col("command_id").isNull()).select(
        F.col("equipment_id").alias("id"), F.col("available").alias("_available"), F.col("quantity").alias("_quantity"))
    moved = requests.record_backloads(t).tables["equipment"].select("id", F.col("location").alias("_location"))
    repaired = bookings.progress_maintenance(t).tables["equipment"].select("id", F.col("status").alias("_status"))
    e = t.equipment
    return (e.join(counted, "id", "left").join(moved, "id", "left").join(repaired, "id", "left")
            .withColumn("available_quantity", F.coalesce("_available", "available_quantity"))
            .withColumn("quantity", F.coalesce("_quantity", "quantity"))
            .withColumn("location", F.col("_location")).withColumn("status", F.col("_status")).select(*e.columns))


def next_stock(t: Tables, draws: DataFrame) -> DataFrame:
    """Stock items with the balance after their last restock or draw."""
    restocked = F.max(F.when(F.col("kind") == "restock", F.col("ts")))
    last = stock.balance_steps(t, draws).groupBy(F.col("stock_item_id").alias("_id")).agg(
        F.max_by("balance", F.struct("ts", "seq", "pos", "line_id")).alias("_balance"), restocked.alias("_at"))
    s = t.stock_items
    return (s.join(last, s["id"] == F.col("_id"), "left").withColumn("quantity", F.coalesce("_balance", "quantity"))
            .withColumn("updated_at", F.coalesce("_at", "updated_at")).select(*s.columns))


def replay(t: Tables, keep: Keep) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables after all commands of ``t.command_log`` (one row per command id), and the refused commands.

    ``keep`` stores an intermediate result under a name and returns it as read back, so that
    every timeline is computed once.
    """
    a = F.col("action")
    before = t
    plus = lambda table, *rows: _union(t[table], *rows)
    created, direct = requests.create_requests(t), requests.create_direct_manifests(t, keep)
    place = t.command_log.select("command_id", "ts", "seq")
    entries = keep(direct.report.join(place, "command_id"), "manifest_entries")
    adding = stock.add_units(t)
    added = (adding.report.filter("accepted").join(place, "command_id")
             .withColumn("id", stock._new_id(F.lit("equipment_units"), "command_id")))
    made = _union(*[conform(job.created["equipment_units"], ALL_TABLES["equipment_units"]) for job in (direct, adding)])
    unnumbered = direct.appends["user_requests"].drop("manifest_seq_no", "manifest_doc_no", "manifest_ref")
    t = t.replace(
        user_requests=plus("user_requests", keep(_union(created.appends["user_requests"], unnumbered), "new_requests")),
        user_request_items=plus("user_request_items", keep(
            _union(created.appends["user_request_items"], direct.appends["user_request_items"]), "new_lines")),
        equipment_units=plus("equipment_units", keep(new_units(t, entries, added, made), "new_units")), commands_distinct=True)

    steps = keep(request_steps(t), "request_steps")
    idle = steps.filter(F.col("outcome") != "applied").select("command_id", F.col("outcome").alias("reason"))
    log = t.command_log
    t = t.replace(command_log=log.filter(~a.isin(REQUEST_ACTIONS)).unionByName(
        steps.filter(F.col("outcome") == "applied").select(*log.columns)), commands_distinct=True)
    line_log = keep(line_steps(t, steps), "line_steps")

    asked = bookings.booking_orders(t).withColumn("booking_id", stock._new_id(F.lit("bookings"), "command_id"))
    orders = keep(asked.drop("_eq", "available"), "booking_orders")
    valid = orders.filter(F.col("reason").isNull())
    carts = valid.select(F.col("booking_id").alias("id"), "equipment_id", "user_id", "quantity", "start_date", "end_date", "purpose",
                         F.lit("pending").alias("status"), F.lit("cart").alias("booking_source"),
                         F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    loans = line_log.filter(F.col("opened").isNotNull()).select(
        F.col("opened").alias("id"), "equipment_id", "user_id", F.size("units").alias("quantity"), F.col("ts").alias("start_date"),
        F.timestamp_micros(F.unix_micros("ts") + requests.LOAN_DAYS * 86_400_000_000).alias("end_date"), "purpose",
        F.lit("active").alias("status"), F.lit("user_request").alias("booking_source"), "approved_by",
        F.col("ts").alias("approved_at"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    repairs = keep(requests.complete_requests(t).appends["maintenance_records"], "repair_orders")
    t = t.replace(bookings=_union(t.bookings, carts, loans), maintenance_records=_union(t.maintenance_records, repairs),
                  commands_distinct=True)
    booking_log = keep(booking_steps(t, line_log), "booking_steps")
    unit_log = keep(unit_steps(t, line_log, entries, added), "unit_steps")
    model_log = keep(model_steps(before, unit_log, valid, booking_log), "model_steps")

    no_room = model_log.filter(~F.col("accepted")).select("command_id")
    never = no_room.select(stock._new_id(F.lit("bookings"), "command_id").alias("booking_id"))
    void = booking_log.join(never, "booking_id", "left_semi").filter(a != "complete").select("command_id", F.lit("unknown_booking").alias("reason"))
    booking_log = booking_log.join(never, "booking_id", "left_anti")
    t = t.replace(bookings=t.bookings.join(never.withColumnRenamed("booking_id", "id"), "id", "left_anti"), commands_distinct=True)

    draws = keep(stock.supply_draws(t), "supply_draws")
    restocks, drawn, orders_done = stock.add_stock(t), stock.fulfill_supplies(t, draws), bookings.progress_maintenance(t)
    manifests = commands(t, ["direct_manifest"]).select(
        stock._new_id(F.lit("user_requests"), "command_id").alias("request_id"), "ts", "seq")
    tables = {
        "user_requests": next_requests(t, steps, manifests, keep),
        "user_request_items": next_lines(t, line_log, draws),
        "bookings": next_bookings(t, booking_log),
        "booking_return_inspections": next_inspections(t, booking_log),
        "equipment_units": next_units(t, unit_log),
        "equipment": next_equipment(t, model_log),
        "maintenance_records": orders_done.tables["maintenance_records"],
        "stock_items": next_stock(t, draws),
        "stock_additions": _union(t.stock_additions, restocks.appends["stock_additions"]),
        **{name: _union(t[name], rows) for name, rows in drawn.appends.items()},
        "settings": intake.current_settings(t).tables["settings"],
        "pick_lists": intake.pick_lists(t).tables["pick_lists"],
    }
    refused = [
        intake.ingest_commands(before).rejects.select("command_id", F.col("status").alias("reason")), idle,
        created.rejects.filter(F.col("reason") != "bad_payload"), orders.filter(F.col("reason").isNotNull()),
        no_room.withColumn("reason", F.lit("insufficient")), void,
        booking_log.filter(F.col("outcome") != "applied").withColumn("reason", F.col("outcome")),
        restocks.rejects, adding.rejects, orders_done.rejects]
    return tables, _union(*[r.select("command_id", "reason") for r in refused])


def _union(first: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first
