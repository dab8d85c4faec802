"""Request workflow jobs: each applies one kind of command to the request tables.

Commands are applied in ``(ts, seq)`` order. Where the last command wins, the
winner is found with ``max_by`` over the ordering key (a grouped aggregate with a
map-side partial step); per-request windows are used only where a command's
outcome depends on earlier commands of the same request, which are few.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import padded, utc_date
from stockyard.functions.commands import commands, field, id_field, json_kind, json_text, order_key
from stockyard.functions.scan import day_bucket, ordered_rank
from stockyard.operators.enrich import line_units
from stockyard.operators.result import JobResult
from stockyard.operators.stock import _new_id
from stockyard.sources.tables import Tables


def to_ntz(ts="ts") -> Column:
    """UTC wall-clock of a zoned timestamp as a zone-less timestamp (session-zone free)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(ts) if isinstance(ts, str) else ts), epoch)


def request_commands(t: Tables, actions) -> DataFrame:
    """Distinct JSON-object commands of ``actions`` whose request_id names a request."""
    ids = t.user_requests.select(F.col("id").alias("request_id"))
    return commands(t, actions).join(ids, "request_id", "left_semi")


def _apply_updates(base: DataFrame, updates: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``base`` with ``cols`` replaced from ``updates`` (keyed by ``key`` = base id)."""
    u = updates.select(F.col(key).alias("_k"), *[F.col(c).alias("_n_" + c) for c in cols],
                       F.lit(True).alias("_hit"))
    out = base.join(u, base["id"] == u["_k"], "left")
    return out.select(*[
        (F.when(F.col("_hit"), F.col("_n_" + c)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
        for c in base.columns])


def _last(value: Column, when: Column) -> Column:
    """Value of the latest command (by ts, seq) among rows where ``when`` holds."""
    return F.max_by(value, F.when(when, order_key()))


def advance_requests(t: Tables) -> JobResult:
    """Approve, reject, start-return and return commands; the last command wins."""
    a = F.col("action")
    cmds = request_commands(t, ["approve_request", "reject_request", "start_return", "return"]).select(
        "request_id", "action", "ts", "seq", id_field("$.approved_by").alias("p_approved_by"),
        field("$.reason").alias("p_reason"), json_text("$.return_notes").alias("p_notes"))
    status_of = (F.when(a == "approve_request", "approved").when(a == "reject_request", "rejected")
                 .when(a == "start_return", "pending_return").otherwise("returning"))
    agg = cmds.groupBy("request_id").agg(
        F.max_by(status_of, order_key()).alias("status"),
        _last(F.struct(F.col("p_approved_by").alias("v"), to_ntz("ts").alias("at")), a == "approve_request").alias("appr"),
        _last(F.struct(F.col("p_reason").alias("v")), a == "reject_request").alias("rej"),
        _last(F.struct(F.col("p_notes").alias("v")), a == "start_return").alias("ret"),
        F.count("*").alias("commands"), F.max("ts").alias("last_ts"))
    r = t.user_requests.select(F.col("id").alias("request_id"), F.col("approved_by").alias("o_by"),
                               F.col("approved_at").alias("o_at"), F.col("rejected_reason").alias("o_rej"),
                               F.col("return_notes").alias("o_notes"))
    report = (agg.join(r, "request_id").select(
        "request_id", "status",
        F.when(F.col("appr").isNotNull(), F.col("appr.v")).otherwise(F.col("o_by")).alias("approved_by"),
        F.when(F.col("appr").isNotNull(), F.col("appr.at")).otherwise(F.col("o_at")).alias("approved_at"),
        F.when(F.col("rej").isNotNull(), F.col("rej.v")).otherwise(F.col("o_rej")).alias("rejected_reason"),
        F.when(F.col("ret").isNotNull(), F.col("ret.v")).otherwise(F.col("o_notes")).alias("return_notes"),
        "commands", to_ntz("last_ts").alias("updated_at")))
    upd = report.withColumnRenamed("request_id", "id")
    nxt = _apply_updates(t.user_requests, upd, "id",
                         ["status", "approved_by", "approved_at", "rejected_reason", "return_notes", "updated_at"])
    return JobResult(report.drop("updated_at"), tables={"user_requests": nxt})


def _first_commands(cmds: DataFrame) -> DataFrame:
    """Each targeted request with the (ts, seq) of its first command."""
    return cmds.groupBy("request_id").agg(F.min(order_key()).alias("first")).select(
        "request_id", F.col("first.ts").alias("ts"), F.col("first.seq").alias("seq"))


def number_manifests(todo: DataFrame, t: Tables) -> DataFrame:
    """Give rows of ``todo`` (request_id, ts, seq) the next manifest numbers in (ts, seq) order.

    The sequence never resets and continues from the largest stored number. Rows are
    numbered per day in parallel and offset by the counts of earlier days.
    """
    top = t.user_requests.select(F.max("manifest_seq_no")).scalar()
    ranked = ordered_rank(todo, [], [F.col("ts"), F.col("seq"), F.col("request_id")], day_bucket("ts"))
    day = utc_date("ts")
    seq_no = (F.coalesce(top, F.lit(0)) + F.col("rank")).cast("int")
    return (ranked.withColumn("manifest_seq_no", seq_no)
            .withColumn("manifest_doc_no", F.concat(F.lit("EQ."), F.date_format(day, "yyyy"), F.lit("-"),
                                                    padded("manifest_seq_no", 4)))
            .withColumn("manifest_ref", F.concat(F.lit("ON/"), padded("manifest_seq_no", 3), F.lit("-"),
                                                 F.date_format(day, "dd/MM/yyyy"))))


def assign_manifest_numbers(t: Tables) -> JobResult:
    """Manifest numbers for fulfilled requests that have none; stored numbers are kept."""
    first = _first_commands(request_commands(t, ["fulfill"]))
    r = t.user_requests.select(F.col("id").alias("request_id"), "manifest_seq_no", "manifest_doc_no", "manifest_ref")
    j = first.join(r, "request_id")
    kept = j.filter(F.col("manifest_seq_no").isNotNull()).select(
        "request_id", "manifest_seq_no", "manifest_doc_no", "manifest_ref", F.lit(False).alias("assigned"))
    new = number_manifests(j.filter(F.col("manifest_seq_no").isNull()).select("request_id", "ts", "seq"), t).select(
        "request_id", "manifest_seq_no", "manifest_doc_no", "manifest_ref", F.lit(True).alias("assigned"))
    report = kept.unionByName(new)
    nxt = _apply_updates(t.user_requests, new.withColumnRenamed("request_id", "id"), "id",
                         ["manifest_seq_no", "manifest_doc_no", "manifest_ref"])
    return JobResult(report, tables={"user_requests": nxt})


def assign_backload_numbers(t: Tables) -> JobResult:
    """Yearly backload numbers for backloaded requests whose number is missing or ''."""
    first = _first_commands(request_commands(t, ["record_backload"]))
    r = t.user_requests.select(F.col("id").alias("request_id"), "backload_doc_no")
    j = first.join(r, "request_id")
    has = F.col("backload_doc_no").isNotNull() & (F.col("backload_doc_no") != "")
    kept = j.filter(has).select("request_id", "backload_doc_no", F.lit(False).alias("assigned"))
    todo = j.filter(~has).withColumn("year", F.date_format(utc_date("ts"), "yyyy"))
    doc = F.col("backload_doc_no")
    prefix_year = F.regexp_extract(doc, r"^EQ\.BL/([0-9]+)-", 1)
    stored = (t.user_requests.filter(doc.startswith("EQ.BL/"))
              .select(prefix_year.alias("year"),
                      F.when(F.regexp_extract(doc, r"^EQ\.BL/[0-9]+-([0-9]+)$", 1) != "",
                             F.regexp_extract(doc, r"^EQ\.BL/[0-9]+-([0-9]+)$", 1).try_cast("decimal(38,0)"))
                      .alias("n"))
              .filter(F.col("year") != "")
              .groupBy("year").agg(F.max("n").alias("top")))
    ranked = ordered_rank(todo, ["year"], [F.col("ts"), F.col("seq"), F.col("request_id")], day_bucket("ts"))
    number = (F.coalesce(F.col("top"), F.lit(0)) + F.col("rank")).cast("bigint")
    new = (ranked.join(stored, "year", "left")
           .select("request_id", F.concat(F.lit("EQ.BL/"), F.col("year"), F.lit("-"), padded(number, 4))
                   .alias("backload_doc_no"), F.lit(True).alias("assigned")))
    report = kept.unionByName(new)
    nxt = _apply_updates(t.user_requests, new.withColumnRenamed("request_id", "id"), "id", ["backload_doc_no"])
    return JobResult(report, tables={"user_requests": nxt})


def _freed_units(t: Tables, request_ids: DataFrame) -> DataFrame:
    """Distinct existing units listed on the lines of the given requests: (request_id, unit_id, equipment_id)."""
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    return (line_units(t.user_request_items).join(request_ids, "request_id", "left_semi")
            .select("request_id", "unit_id").distinct().join(units, "unit_id"))


def set_unit_status(t: Tables, changes: DataFrame) -> DataFrame:
    """Next equipment_units with (unit_id, status[, updated_at]) changes applied."""
    u = t.equipment_units
    c = changes.select(F.col("unit_id").alias("_uid"), F.col("status").alias("_st"))
    return (u.join(c, u["id"] == c["_uid"], "left")
            .withColumn("status", F.coalesce("_st", "status")).select(*u.columns))


def recount_available(t: Tables, units: DataFrame, models: DataFrame) -> DataFrame:
    """Next equipment with ``available_quantity`` recounted from ``units`` for ``models``."""
    touched = models.select("equipment_id").distinct()
    counts = (units.join(touched, "equipment_id", "left_semi").groupBy("equipment_id")
              .agg(F.count_if(F.col("status") == "available").alias("_avail")))
    counts = touched.join(counts, "equipment_id", "left").select(
        F.col("equipment_id").alias("_eid"), F.coalesce("_avail", F.lit(0)).cast("int").alias("_avail"))
    e = t.equipment
    return (e.join(counts, e["id"] == counts["_eid"], "left")
            .withColumn("available_quantity", F.when(F.col("_eid").isNotNull(), F.col("_avail"))
                        .otherwise(F.col("available_quantity")))
            .select(*e.columns))


def _per_request_order(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy("ts", "seq", "command_id")
    return df.withColumn("nth", F.row_number().over(w))


def cancel_requests(t: Tables) -> JobResult:
    """Cancel requests unless closed or backloaded; their units become available."""
    cmds = commands(t, ["cancel_request"]).select("command_id", "request_id", "ts", "seq")
    r = t.user_requests.select(F.col("id").alias("request_id"), "status", "backload_doc_no", F.lit(True).alias("_known"))
    j = _per_request_order(cmds.join(r, "request_id", "left"))
    eligible = (~F.col("status").isin("cancelled", "completed")
                & (F.col("backload_doc_no").isNull() | (F.col("backload_doc_no") == "")))
    j = j.withColumn("outcome", F.when(F.col("_known").isNull(), "unknown_request")
                     .when(eligible & (F.col("nth") == 1), "cancelled").otherwise("refused"))
    done = j.filter(F.col("outcome") == "cancelled").select("request_id", "ts")
    freed = _freed_units(t, done.select("request_id"))
    n = freed.groupBy("request_id").agg(F.count("*").alias("_n"))
    report = (j.join(n, "request_id", "left")
              .select("command_id", "request_id", "outcome",
                      F.when(F.col("outcome") == "cancelled", F.coalesce("_n", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("units_freed")))
    units = set_unit_status(t, freed.select("unit_id", F.lit("available").alias("status")).distinct())
    reqs = _apply_updates(t.user_requests, done.select(F.col("request_id").alias("id"),
                          F.lit("cancelled").alias("status"), to_ntz("ts").alias("updated_at")),
                          "id", ["status", "updated_at"])
    rejects = report.filter(F.col("outcome") != "cancelled").select("command_id", "request_id", F.col("outcome").alias("reason"))
    return JobResult(report, tables={"user_requests": reqs, "equipment_units": units,
                                     "equipment": recount_available(t, units, freed)}, rejects=rejects)


def delete_requests(t: Tables) -> JobResult:
    """Delete requests never backloaded, with their lines; free units unless cancelled."""
    cmds = commands(t, ["delete_request"]).select("command_id", "request_id", "ts", "seq")
    r = t.user_requests.select(F.col("id").alias("request_id"), "status", "backload_doc_no", F.lit(True).alias("_known"))
    j = _per_request_order(cmds.join(r, "request_id", "left"))
    backloaded = F.col("backload_doc_no").isNotNull() & (F.col("backload_doc_no") != "")
    j = j.withColumn("outcome", F.when(F.col("_known").isNull(), "unknown_request")
                     .when(backloaded, "refused").when(F.col("nth") == 1, "deleted").otherwise("unknown_request"))
    deleted = j.filter(F.col("outcome") == "deleted").select("request_id", "status")
    freed = _freed_units(t, deleted.filter(F.col("status") != "cancelled").select("request_id"))
    n = freed.groupBy("request_id").agg(F.count("*").alias("_n"))
    lines = t.user_request_items.groupBy("request_id").agg(F.count("*").alias("_l"))
    is_del = F.col("outcome") == "deleted"
    report = (j.join(n, "request_id", "left").join(lines, "request_id", "left")
              .select("command_id", "request_id", "outcome",
                      F.when(is_del, F.coalesce("_n", F.lit(0))).otherwise(0).cast("bigint").alias("units_freed"),
                      F.when(is_del, F.coalesce("_l", F.lit(0))).otherwise(0).cast("bigint").alias("lines_removed")))
    units = set_unit_status(t, freed.select("unit_id", F.lit("available").alias("status")).distinct())
    gone = deleted.select(F.col("request_id").alias("id"))
    rejects = report.filter(F.col("outcome") != "deleted").select("command_id", "request_id", F.col("outcome").alias("reason"))
    return JobResult(report, tables={
        "user_requests": t.user_requests.join(gone, "id", "left_anti"),
        "user_request_items": t.user_request_items.join(deleted.select("request_id"), "request_id", "left_anti"),
        "equipment_units": units,
        "equipment": recount_available(t, units, freed)}, rejects=rejects)


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def create_requests(t: Tables) -> JobResult:
    """Split create-request commands into pending headers and their lines."""
    cmds = commands(t, ["create_request"], objects_only=False)
    typ, purpose = field("$.type"), field("$.purpose")
    cmds = cmds.withColumn("reason", F.when(~F.col("is_object"), "bad_payload")
                           .when(~F.coalesce(typ.isin("equipment", "supply"), F.lit(False)), "bad_type")
                           .when(purpose.isNull() | (F.trim(purpose) == ""), "missing_purpose"))
    ok = cmds.filter(F.col("reason").isNull())
    item_t = "array<struct<item_type:string,equipment_id:string,stock_item_id:string,quantity:string>>"
    rows = ok.select(
        "command_id", "ts", id_field("$.user_id").alias("user_id"), typ.alias("type"), purpose.alias("purpose"),
        _blank_to_null(field("$.project_name")).alias("project_name"),
        _blank_to_null(field("$.start_date")).try_cast("date").alias("start_date"),
        _blank_to_null(field("$.end_date")).try_cast("date").alias("end_date"),
        F.posexplode_outer(F.try_variant_get(F.col("pv"), "$.items", item_t)).alias("pos", "item"))
    as_id = lambda c: F.when(c.rlike("^[0-9]+$"), c.cast("bigint"))
    report = rows.select(
        "command_id", F.when(F.col("item").isNotNull(), F.col("pos") + 1).cast("int").alias("position"),
        "user_id", "type", "purpose", "project_name", "start_date", "end_date",
        F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
        F.col("item.item_type").alias("item_type"), as_id(F.col("item.equipment_id")).alias("equipment_id"),
        as_id(F.col("item.stock_item_id")).alias("stock_item_id"),
        F.when(F.col("item").isNotNull(), F.coalesce(F.col("item.quantity").try_cast("int"), F.lit(1)))
         .alias("quantity"))
    req_id = _new_id(F.lit("user_requests"), F.col("command_id"))
    headers = (report.filter((F.col("position") == 1) | F.col("position").isNull())
               .select(req_id.alias("id"), "user_id", "type", "purpose", "status", "project_name",
                       "start_date", "end_date", to_ntz("created_at").alias("created_at"),
                       to_ntz("created_at").alias("updated_at")))
    lines = (report.filter(F.col("position").isNotNull())
             .select(_new_id(F.lit("user_request_items"), "command_id", "position").alias("id"),
                     req_id.alias("request_id"), "item_type", "equipment_id", "stock_item_id", "quantity",
                     to_ntz("created_at").alias("created_at")))
    rejects = cmds.filter(F.col("reason").isNotNull()).select("command_id", "ts", "reason")
    return JobResult(report, appends={"user_requests": headers, "user_request_items": lines}, rejects=rejects)


def _fulfilments(t: Tables) -> DataFrame:
    """Every fulfilment entry of fulfil commands on known requests, with its position."""
    return fulfilment_entries(request_commands(t, ["fulfill"]))


def fulfilment_entries(cmds: DataFrame) -> DataFrame:
    """One row per fulfilment entry of parsed fulfil commands, with its position."""
    f_t = "array<struct<item_id:string,unit_ids:array<string>,fulfilled_quantity:string>>"
    return (cmds.select("command_id", "request_id", "ts", "seq",
                        F.posexplode(F.try_variant_get(F.col("pv"), "$.fulfillments", f_t)).alias("pos", "f"))
            .select("command_id", "request_id", "ts", "seq", "pos",
                    F.when(F.col("f.item_id").rlike("^[0-9]+$"), F.col("f.item_id").cast("bigint")).alias("line_id"),
                    F.transform("f.unit_ids", lambda x: F.when(x.rlike("^[0-9]+$"), x.cast("bigint"))).alias("unit_ids")))


def fulfill_equipment(t: Tables) -> JobResult:
    """Assign units to equipment lines, reserve them, and mark requests waiting for pickup."""
    lines = (t.user_request_items.filter(F.col("item_type") == "equipment")
             .select(F.col("id").alias("line_id"), F.col("request_id").alias("_rid")).dropDuplicates(["line_id"]))
    applying = (_fulfilments(t).filter(F.size("unit_ids") > 0).join(lines, "line_id")
                .filter(F.col("_rid") == F.col("request_id")).drop("_rid"))
    report = (applying.groupBy("line_id")
              .agg(F.max_by(F.struct("request_id", "unit_ids"), F.struct("ts", "seq", "pos")).alias("l"))
              .select("line_id", "l.request_id", "l.unit_ids", F.size("l.unit_ids").cast("int").alias("fulfilled_quantity")))
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    reserved = (applying.select(F.explode("unit_ids").alias("unit_id")).filter(F.col("unit_id").isNotNull())
                .distinct().join(units, "unit_id"))
    next_units = set_unit_status(t, reserved.select("unit_id", F.lit("reserved").alias("status")))
    li = t.user_request_items
    upd = report.select(F.col("line_id").alias("_lid"), F.col("unit_ids").alias("_u"), F.col("fulfilled_quantity").alias("_fq"))
    next_lines = (li.join(upd, li["id"] == upd["_lid"], "left")
                  .withColumn("unit_ids", F.when(F.col("_lid").isNotNull(), F.col("_u")).otherwise(F.col("unit_ids")))
                  .withColumn("fulfilled_quantity", F.coalesce("_fq", "fulfilled_quantity"))
                  .select(*li.columns))
    hdr = (request_commands(t, ["fulfill"]).groupBy("request_id").agg(F.max_by(F.struct(
        id_field("$.fulfilled_by").alias("fulfilled_by"), to_ntz("ts").alias("fulfilled_at"),
        field("$.manifest.to").alias("manifest_to"), field("$.manifest.attn").alias("manifest_attn"),
        field("$.manifest.carrier").alias("manifest_carrier"), field("$.manifest.truck").alias("manifest_truck")),
        order_key()).alias("h"))
        .select(F.col("request_id").alias("id"), F.lit("waiting_pickup").alias("status"), "h.*",
                F.col("h.fulfilled_at").alias("updated_at")))
    reqs = _apply_updates(t.user_requests, hdr, "id", ["status", "fulfilled_by", "fulfilled_at", "manifest_to",
                                                       "manifest_attn", "manifest_carrier", "manifest_truck", "updated_at"])
    return JobResult(report, tables={"user_request_items": next_lines, "equipment_units": next_units,
                                     "equipment": recount_available(t, next_units, reserved),
                                     "user_requests": reqs})


# Length of the booking opened when a request is handed over, in days of 24 hours.
LOAN_DAYS = 30


def receive_requests(t: Tables) -> JobResult:
    """Hand over requests: one 30-day active booking per equipment line with units."""
    cmds = request_commands(t, ["receive"]).select("command_id", "request_id", "ts", "seq")
    lines = (t.user_request_items.filter((F.col("item_type") == "equipment") & (F.size("unit_ids") > 0))
             .select(F.col("id").alias("line_id"), "request_id", "equipment_id", "unit_ids").distinct())
    r = t.user_requests.select(F.col("id").alias("request_id"), "user_id", "purpose", "type",
                               F.col("fulfilled_by").alias("approved_by"))
    report = (cmds.join(lines, "request_id").join(r, "request_id")
              .select("command_id", "line_id", "request_id", "equipment_id", "user_id", "purpose", "approved_by",
                      F.size("unit_ids").cast("int").alias("quantity"), F.col("ts").alias("start_date"),
                      F.timestamp_micros(F.unix_micros("ts") + LOAN_DAYS * 86_400_000_000).alias("end_date"),
                      F.lit("active").alias("status"), F.lit("user_request").alias("booking_source"),
                      "unit_ids", "ts", "seq"))
    bookings = report.select(_new_id(F.lit("bookings"), "command_id", "line_id").alias("id"), "equipment_id",
                             "user_id", "quantity", "start_date", "end_date", "purpose", "status", "booking_source",
                             "approved_by", F.col("ts").alias("approved_at"), F.col("ts").alias("created_at"),
                             F.col("ts").alias("updated_at"))
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    booked = report.select(F.explode(F.array_distinct("unit_ids")).alias("unit_id")).distinct().join(units, "unit_id")
    next_units = set_unit_status(t, booked.select("unit_id", F.lit("booked").alias("status")))
    last_booking = (report.groupBy("line_id").agg(F.max_by(_new_id(F.lit("bookings"), "command_id", "line_id"),
                                                          F.struct("ts", "seq")).alias("_bid")))
    li = t.user_request_items
    next_lines = (li.join(last_booking, li["id"] == last_booking["line_id"], "left")
                  .withColumn("booking_id", F.coalesce("_bid", "booking_id")).select(*li.columns))
    status = (cmds.join(r, "request_id").groupBy("request_id").agg(
        F.first("type").alias("type"), F.max("ts").alias("ts"))
        .select(F.col("request_id").alias("id"),
                F.when(F.col("type") == "supply", "completed").otherwise("in_use").alias("status"),
                to_ntz("ts").alias("updated_at")))
    reqs = _apply_updates(t.user_requests, status, "id", ["status", "updated_at"])
    return JobResult(report.drop("unit_ids", "ts", "seq"),
                     tables={"equipment_units": next_units, "equipment": recount_available(t, next_units, booked),
                             "user_request_items": next_lines, "user_requests": reqs},
                     appends={"bookings": bookings})


def complete_requests(t: Tables) -> JobResult:
    """Close returned requests: bookings complete, units freed or sent to maintenance."""
    res_t = "array<struct<unit_id:string,equipment_id:string,name:string,condition:string,note:string>>"
    cmds = request_commands(t, ["complete"]).select(
        "command_id", "request_id", "ts", "seq", F.try_variant_get(F.col("pv"), "$.results", res_t).alias("results"))
    results = (cmds.select("command_id", F.posexplode("results").alias("pos", "r"))
               .select("command_id", "pos",
                       F.when(F.col("r.unit_id").rlike("^[0-9]+$"), F.col("r.unit_id").cast("bigint")).alias("unit_id"),
                       F.when(F.col("r.equipment_id").rlike("^[0-9]+$"), F.col("r.equipment_id").cast("bigint"))
                        .alias("equipment_id"),
                       F.col("r.condition").alias("condition"), F.col("r.note").alias("note")))
    first_result = (results.filter(F.col("unit_id").isNotNull()).groupBy("command_id", "unit_id")
                    .agg(F.min_by("condition", "pos").alias("condition")))
    eq_lines = t.user_request_items.filter(F.col("item_type") == "equipment")
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    listed = line_units(eq_lines).select("request_id", "unit_id").distinct().join(units, "unit_id")
    decided = (cmds.select("command_id", "request_id", "ts", "seq").join(listed, "request_id")
               .join(first_result, ["command_id", "unit_id"], "left")
               .withColumn("status", F.when(F.col("condition") == "damaged", "maintenance").otherwise("available")))
    counts = decided.groupBy("command_id").agg(
        F.count_if(F.col("status") == "available").alias("units_available"),
        F.count_if(F.col("status") == "maintenance").alias("units_maintenance"))
    damaged = results.filter((F.col("condition") == "damaged") & F.col("equipment_id").isNotNull())
    repairs = damaged.groupBy("command_id").agg(F.count("*").alias("repair_orders"))
    report = (cmds.join(counts, "command_id", "left").join(repairs, "command_id", "left")
              .select("command_id", "request_id",
                      F.coalesce("units_available", F.lit(0)).cast("bigint").alias("units_available"),
                      F.coalesce("units_maintenance", F.lit(0)).cast("bigint").alias("units_maintenance"),
                      F.coalesce("repair_orders", F.lit(0)).cast("bigint").alias("repair_orders"))
              .withColumn("has_damaged", F.col("repair_orders") > 0))
    final = decided.groupBy("unit_id").agg(F.max_by("status", F.struct("ts", "seq")).alias("status"),
                                           F.first("equipment_id").alias("equipment_id"))
    next_units = set_unit_status(t, final)
    booking_ids = (t.user_request_items.join(cmds.select("request_id"), "request_id", "left_semi")
                   .filter(F.col("booking_id").isNotNull()).select(F.col("booking_id").alias("_bid")).distinct())
    b = t.bookings
    next_bookings = (b.join(booking_ids, b["id"] == booking_ids["_bid"], "left")
                     .withColumn("status", F.when(F.col("_bid").isNotNull(), "completed").otherwise(F.col("status")))
                     .select(*b.columns))
    orders = (damaged.join(cmds.select("command_id", "ts"), "command_id")
              .select(_new_id(F.lit("maintenance_records"), "command_id", "pos").alias("id"), "equipment_id",
                      "unit_id", F.lit(None).cast("bigint").alias("technician_id"),
                      utc_date("ts").alias("scheduled_date"), F.lit("scheduled").alias("status"),
                      F.lit("repair").alias("type"),
                      F.coalesce(F.col("note"), F.lit("Damaged on return")).alias("description"),
                      F.col("ts").alias("created_at"), F.col("ts").alias("updated_at")))
    done = cmds.groupBy("request_id").agg(F.max("ts").alias("ts")).select(
        F.col("request_id").alias("id"), F.lit("completed").alias("status"), to_ntz("ts").alias("updated_at"))
    reqs = _apply_updates(t.user_requests, done, "id", ["status", "updated_at"])
    return JobResult(report, tables={"bookings": next_bookings, "equipment_units": next_units,
                                     "equipment": recount_available(t, next_units, final),
                                     "user_requests": reqs},
                     appends={"maintenance_records": orders})


# Manifest fields a revision overwrites (absent keys clear them).
REVISED_FIELDS = ["to", "doc_no", "date", "attn", "cc", "carrier", "truck", "on", "ref", "responsible",
                  "project", "department"]


def revise_manifests(t: Tables) -> JobResult:
    """Overwrite manifest fields, keep purpose/end date unless given, bump the revision."""
    cmds = (request_commands(t, ["revise_manifest"])
            .filter(F.coalesce(json_kind("$.manifest").startswith("OBJECT"), F.lit(False))))
    vals = [field(f"$.manifest.{f}").alias(f"manifest_{f}") for f in REVISED_FIELDS]
    agg = cmds.groupBy("request_id").agg(
        F.max_by(F.struct(*vals), order_key()).alias("m"),
        _last(field("$.manifest.purpose"), field("$.manifest.purpose").isNotNull()).alias("p_purpose"),
        _last(field("$.manifest.end_date"), field("$.manifest.end_date").isNotNull()).alias("p_end"),
        F.count("*").alias("n"), F.min(order_key()).alias("first"), F.max("ts").alias("last_ts"))
    r = t.user_requests.select(F.col("id").alias("request_id"), "purpose", "end_date", "manifest_rev_no",
                               "manifest_seq_no")
    j = agg.join(r, "request_id")
    todo = j.filter(F.col("manifest_seq_no").isNull()).select("request_id", "first.ts", "first.seq")
    filled = number_manifests(todo, t).select("request_id", F.col("manifest_seq_no").alias("_new_seq"))
    out = (j.join(filled, "request_id", "left")
           .select("request_id", "m.*", F.coalesce("p_purpose", "purpose").alias("purpose"),
                   F.coalesce(F.col("p_end").try_cast("date"), F.col("end_date")).alias("end_date"),
                   (F.coalesce("manifest_rev_no", F.lit(0)) + F.col("n")).cast("int").alias("manifest_rev_no"),
                   F.coalesce("manifest_seq_no", "_new_seq").cast("int").alias("manifest_seq_no"),
                   to_ntz("last_ts").alias("updated_at")))
    out = out.withColumn("manifest_date", F.col("manifest_date").try_cast("date"))
    report = out.select("request_id", "manifest_to", "manifest_truck", "manifest_carrier", "manifest_attn",
                        "purpose", "end_date", "manifest_rev_no", "manifest_seq_no")
    cols = [f"manifest_{f}" for f in REVISED_FIELDS] + ["purpose", "end_date", "manifest_rev_no",
                                                        "manifest_seq_no", "updated_at"]
    nxt = _apply_updates(t.user_requests, out.withColumnRenamed("request_id", "id"), "id", cols)
    return JobResult(report, tables={"user_requests": nxt})


# Backload fields a record keeps unless the command gives a value.
BACKLOAD_RECORD_FIELDS = ["no", "doc_no", "ref", "to", "attn", "cc", "date", "carrier", "truck", "on",
                          "responsible", "location", "project", "department"]


def record_backloads(t: Tables) -> JobResult:
    """Record backload details (given values replace, absent keep) and move models."""
    cmds = (request_commands(t, ["record_backload"])
            .filter(F.coalesce(json_kind("$.backload").startswith("OBJECT"), F.lit(False))))
    aggs = [_last(field(f"$.backload.{f}"), field(f"$.backload.{f}").isNotNull()).alias(f"p_{f}")
            for f in BACKLOAD_RECORD_FIELDS]
    agg = cmds.groupBy("request_id").agg(*aggs, F.max("ts").alias("last_ts"))
    r = t.user_requests.select(F.col("id").alias("request_id"),
                               *[f"backload_{f}" for f in BACKLOAD_RECORD_FIELDS])
    out = agg.join(r, "request_id").select(
        "request_id",
        *[(F.coalesce(F.col(f"p_{f}").try_cast("date"), F.col(f"backload_{f}")) if f == "date"
           else F.coalesce(F.col(f"p_{f}"), F.col(f"backload_{f}"))).alias(f"backload_{f}")
          for f in BACKLOAD_RECORD_FIELDS],
        to_ntz("last_ts").alias("updated_at"))
    report = out.select("request_id", "backload_doc_no", "backload_ref", "backload_to", "backload_carrier",
                        "backload_location")
    cols = [f"backload_{f}" for f in BACKLOAD_RECORD_FIELDS] + ["updated_at"]
    nxt = _apply_updates(t.user_requests, out.withColumnRenamed("request_id", "id"), "id", cols)
    loc = field("$.backload.location")
    moves = (cmds.filter(loc.isNotNull() & (loc != ""))
             .select("request_id", "ts", "seq", loc.alias("location"))
             .join(t.user_request_items.filter(F.col("equipment_id").isNotNull())
                   .select("request_id", "equipment_id").distinct(), "request_id")
             .groupBy("equipment_id").agg(F.max_by("location", F.struct("ts", "seq")).alias("location")))
    e = t.equipment
    m = moves.select(F.col("equipment_id").alias("_eid"), F.col("location").alias("_loc"))
    next_eq = (e.join(m, e["id"] == m["_eid"], "left")
               .withColumn("location", F.coalesce("_loc", "location")).select(*e.columns))
    return JobResult(report, tables={"user_requests": nxt, "equipment": next_eq})


def create_direct_manifests(t: Tables, keep: Callable[[DataFrame, str], DataFrame] | None = None) -> JobResult:
    """Create dispatch manifests directly from commands.

    Each command makes a new request waiting for pickup with the next manifest
    number (same sequence as fulfilments). Each listed unit id is resolved: an
    existing unit is reserved; an equipment id gets a new unit of that model,
    numbered after its highest unit_no, inheriting the model's code (when none is
    given), dimensions and weight, and reserved; any other id is kept as given.
    The report has one row per listed unit entry. ``keep`` can store the resolved entries under
    a name and return them as read back, so that several outputs do not resolve them again.
    """
    cmds = commands(t, ["direct_manifest"]).withColumn(
        "request_id", _new_id(F.lit("user_requests"), F.col("command_id")))
    item_t = "array<struct<equipment_id:string,units:array<struct<unit_id:string,unit_code:string>>>>"
    entries = (cmds.select("command_id", "request_id", "ts", "seq",
                           F.posexplode(F.try_variant_get(F.col("pv"), "$.items", item_t)).alias("item_pos", "item"))
               .select("command_id", "request_id", "ts", "seq", "item_pos",
                       F.when(F.col("item.equipment_id").rlike("^[0-9]+$"), F.col("item.equipment_id").cast("bigint"))
                        .alias("item_equipment_id"),
                       F.posexplode("item.units").alias("unit_pos", "u"))
               .select("*", F.when(F.col("u.unit_id").rlike("^[0-9]+$"), F.col("u.unit_id").cast("bigint"))
                       .alias("given_id"), F.col("u.unit_code").alias("given_code")).drop("u"))
    units = t.equipment_units.select(F.col("id").alias("given_id"), F.col("equipment_id").alias("_unit_model"),
                                     F.lit(True).alias("_is_unit"))
    models = t.equipment.select(F.col("id").alias("given_id"), F.lit(True).alias("_is_model"),
                                F.col("code").alias("_model_code"), F.col("dimensions").alias("_dim"),
                                F.col("weight").alias("_w"))
    r = (entries.join(units, "given_id", "left").join(models, "given_id", "left")
         .withColumn("resolution", F.when(F.col("_is_unit"), "unit").when(F.col("_is_model"), "new_unit")
                     .otherwise("unknown")))
    if keep:
        r = keep(r, "listed_units")
    new = r.filter(F.col("resolution") == "new_unit").withColumn("equipment_id", F.col("given_id"))
    new = ordered_rank(new, ["equipment_id"], [F.col("ts"), F.col("seq"), F.col("item_pos"), F.col("unit_pos")],
                       day_bucket("ts"))
    top = t.equipment_units.groupBy("equipment_id").agg(F.max("unit_no").alias("_top"))
    new = (new.join(top, "equipment_id", "left")
           .withColumn("unit_no", (F.coalesce("_top", F.lit(0)) + F.col("rank")).cast("int"))
           .withColumn("unit_id", _new_id(F.lit("equipment_units"), "command_id", "item_pos", "unit_pos")))
    new_units = new.select(F.col("unit_id").alias("id"), "equipment_id", "unit_no",
                           F.coalesce("given_code", "_model_code").alias("unit_code"),
                           F.lit("reserved").alias("status"), F.lit(0).cast("decimal(10,2)").alias("total_usage_hours"),
                           F.col("_dim").alias("dimension"), F.col("_w").alias("weight"),
                           F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    key = ["command_id", "item_pos", "unit_pos"]
    resolved = (r.join(new.select(*key, F.col("unit_id").alias("_new_uid"), F.col("unit_no").alias("_new_no")),
                       key, "left")
                .withColumn("unit_id", F.when(F.col("resolution") == "unit", F.col("given_id"))
                            .when(F.col("resolution") == "new_unit", F.col("_new_uid")).otherwise(F.col("given_id")))
                .withColumn("equipment_id", F.when(F.col("resolution") == "unit", F.col("_unit_model"))
                            .when(F.col("resolution") == "new_unit", F.col("given_id"))
                            .otherwise(F.col("item_equipment_id"))))
    first = cmds.select("request_id", "ts", "seq")
    numbers = number_manifests(first, t).select("request_id", "manifest_seq_no", "manifest_doc_no", "manifest_ref")
    report = (resolved.join(numbers, "request_id")
              .select("command_id", "request_id", (F.col("item_pos") + 1).cast("int").alias("item_position"),
                      (F.col("unit_pos") + 1).cast("int").alias("unit_position"), "given_id", "resolution",
                      "unit_id", "equipment_id", "manifest_seq_no", "manifest_doc_no"))
    m = lambda k: field(f"$.manifest.{k}")
    headers = (cmds.join(numbers, "request_id")
               .select(F.col("request_id").alias("id"), id_field("$.user_id").alias("user_id"),
                       F.lit("equipment").alias("type"),
                       F.coalesce(field("$.purpose"), field("$.manifest.purpose"), F.lit("Direct manifest")).alias("purpose"),
                       F.lit("waiting_pickup").alias("status"), "manifest_seq_no", "manifest_doc_no", "manifest_ref",
                       m("to").alias("manifest_to"), m("attn").alias("manifest_attn"), m("cc").alias("manifest_cc"),
                       m("carrier").alias("manifest_carrier"), m("truck").alias("manifest_truck"),
                       to_ntz("ts").alias("created_at"), to_ntz("ts").alias("updated_at")))
    lines = (resolved.groupBy("command_id", "request_id", "item_pos")
             .agg(F.first("item_equipment_id").alias("equipment_id"),
                  F.sort_array(F.collect_list(F.struct("unit_pos", "unit_id"))).alias("_u"),
                  F.min("ts").alias("ts"))
             .select(_new_id(F.lit("user_request_items"), "command_id", "item_pos").alias("id"), "request_id",
                     F.lit("equipment").alias("item_type"), "equipment_id",
                     F.size("_u").cast("int").alias("quantity"),
                     F.transform("_u", lambda x: x["unit_id"]).alias("unit_ids"),
                     F.size("_u").cast("int").alias("fulfilled_quantity"), to_ntz("ts").alias("created_at")))
    existing = resolved.filter(F.col("resolution") == "unit").select("unit_id", "equipment_id").distinct()
    units_all = t.equipment_units.unionByName(new_units, allowMissingColumns=True)
    next_units = set_unit_status(t.replace(equipment_units=units_all),
                                 existing.select("unit_id", F.lit("reserved").alias("status")))
    touched = existing.unionByName(new.select("unit_id", "equipment_id"))
    added = new.groupBy("equipment_id").agg(F.count("*").alias("_n"))
    e = t.equipment
    eq_q = (e.join(added.withColumnRenamed("equipment_id", "_eid"), e["id"] == F.col("_eid"), "left")
            .withColumn("quantity", (F.col("quantity") + F.coalesce("_n", F.lit(0))).cast("int"))
            .select(*e.columns))
    next_eq = recount_available(t.replace(equipment=eq_q), next_units, touched)
    return JobResult(report, tables={"equipment_units": next_units, "equipment": next_eq},
                     appends={"user_requests": headers, "user_request_items": lines}, created={"equipment_units": new_units})
