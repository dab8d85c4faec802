"""Join-based reports: where units are, what held them, and enriched listings.

Request lines name their units in an array column (``unit_ids``). A join on array
membership would be a nested-loop join, so every report here first explodes the
de-duplicated array into (line, unit) pairs and then uses equi-joins, which Spark
runs as shuffle or broadcast hash joins chosen at run time (AQE).
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.schemas import NOT_HELD
from stockyard.sources.tables import Tables


def line_units(items: DataFrame) -> DataFrame:
    """(line_id, request_id, unit_id, list_size) for every distinct id on each line.

    NULL and empty lists yield nothing; a repeated id in one list yields one pair.
    Copies of a line row (same id) give the same pairs again: callers that need
    distinct pairs de-duplicate, the others (latest-row maxima, distinct outputs)
    absorb them without an extra shuffle of this, the largest intermediate.
    ``list_size`` keeps the original element count, repeats included.
    """
    return (items
            .filter(F.size("unit_ids") > 0)
            .select(F.col("id").alias("line_id"), "request_id", "item_type",
                    F.size("unit_ids").alias("list_size"),
                    F.explode(F.array_distinct("unit_ids")).alias("unit_id")))


def unit_assignments(t: Tables) -> DataFrame:
    """Line-to-unit pairs for known units, with the unit's model."""
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    return (line_units(t.user_request_items)
            .join(units, "unit_id")
            .select("line_id", "unit_id", "request_id", "equipment_id")
            .distinct())


def held_units(t: Tables, request_cols=()) -> DataFrame:
    """(unit, line, request) triples whose request exists and is past approval.

    Cancelled requests still count as having held the unit.
    """
    reqs = (t.user_requests.filter(~F.col("status").isin(NOT_HELD))
            .select(F.col("id").alias("request_id"), F.col("status").alias("request_status"),
                    F.col("created_at").alias("request_created_at"), *request_cols))
    return line_units(t.user_request_items).join(reqs, "request_id")


def latest_request_per_unit(t: Tables) -> DataFrame:
    """For each unit, the latest qualifying request that held it.

    Latest is the greatest (request created_at, request id, line id). This is a
    grouped max over a struct, so each map task pre-reduces its rows before the
    shuffle (a unit listed on many lines does not concentrate raw rows in one task).
    """
    held = held_units(t, ["project_name", "manifest_doc_no", "manifest_to", "backload_doc_no"])
    best = F.max(F.struct(
        "request_created_at", "request_id", "line_id", "request_status", "project_name",
        "manifest_doc_no", "manifest_to", "backload_doc_no", "list_size")).alias("r")
    return held.groupBy("unit_id").agg(best).select("unit_id", "r.*")


def inventory_status(t: Tables) -> DataFrame:
    """Every unit of a known model with its model and latest holding request."""
    models = t.equipment.select(F.col("id").alias("equipment_id"), "category",
                                F.col("code").alias("equipment_code"),
                                F.col("name").alias("equipment_name"))
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id", "unit_no",
                                     "unit_code", F.col("status").alias("unit_status"))
    latest = latest_request_per_unit(t)
    return (units.join(models, "equipment_id")
            .join(latest, "unit_id", "left")
            .select("equipment_id", "category", "equipment_code", "equipment_name", "unit_id",
                    "unit_no", "unit_code", "unit_status", "request_id", "request_status",
                    "project_name", "manifest_doc_no", "manifest_to", "backload_doc_no",
                    F.when(F.col("backload_doc_no").isNotNull(), F.col("list_size"))
                     .cast("int").alias("backload_qty")))


def project_units_on_site(t: Tables) -> DataFrame:
    """Per project, units, models and requests currently out on open requests."""
    inv = inventory_status(t).filter(
        F.col("request_status").isin("waiting_pickup", "in_use", "pending_return", "returning"))
    return (inv.groupBy("project_name")
            .agg(F.count("*").alias("units"),
                 F.countDistinct("equipment_id").alias("models"),
                 F.countDistinct("request_id").alias("requests")))


def unit_history(t: Tables) -> DataFrame:
    """Distinct (unit code, request) rows for every request that held a coded unit."""
    held = held_units(t, ["project_name", "start_date", "end_date", "manifest_doc_no",
                          "backload_doc_no", "purpose", "user_id"])
    units = (t.equipment_units.filter(F.col("unit_code").isNotNull())
             .select(F.col("id").alias("unit_id"), "equipment_id", "unit_code", "serial_number"))
    models = t.equipment.select(F.col("id").alias("equipment_id"),
                                F.col("name").alias("equipment_name"), "category")
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("department").alias("user_department"))
    return (held.join(units, "unit_id").join(models, "equipment_id")
            .join(users, "user_id", "left")
            .select("unit_code", "serial_number", "equipment_name", "category", "request_id",
                    "request_status", "project_name", "start_date", "end_date",
                    "manifest_doc_no", "backload_doc_no", "purpose",
                    F.col("request_created_at").alias("created_at"), "user_name",
                    "user_department")
            .distinct())


def _packed(df: DataFrame, key: str, fields, alias: str) -> DataFrame:
    """``df`` reduced to (key, struct(fields)) so a missed left join gives a NULL struct."""
    return df.select(F.col("id").alias(key), F.struct(*fields).alias(alias))


def bookings_enriched(t: Tables) -> DataFrame:
    """Bookings with model, requester and approver as nested records."""
    eq = _packed(t.equipment, "equipment_id", ["id", "name", "code", "category"], "equipment")
    person = ["id", "name", "email", "department"]
    usr = _packed(t.users, "user_id", person, "user")
    appr = _packed(t.users, "approved_by", person, "approver")
    b = t.bookings.drop("updated_at").withColumn(
        "booking_source", F.coalesce(F.col("booking_source"), F.lit("cart")))
    return (b.join(eq, "equipment_id", "left").join(usr, "user_id", "left")
            .join(appr, "approved_by", "left")
            .select("id", "equipment_id", "user_id", "quantity", "start_date", "end_date",
                    "purpose", "status", "booking_source", "approved_by", "approved_at",
                    "rejection_reason", "created_at", "equipment", "user", "approver"))


def maintenance_enriched(t: Tables) -> DataFrame:
    """Work orders with model, technician and unit as nested records."""
    eq = _packed(t.equipment, "equipment_id", ["id", "name", "code"], "equipment")
    tech = _packed(t.users, "technician_id", ["id", "name", "email"], "technician")
    unit = _packed(t.equipment_units, "unit_id", ["id", "unit_no", "unit_code"], "unit")
    return (t.maintenance_records.join(eq, "equipment_id", "left")
            .join(tech, "technician_id", "left").join(unit, "unit_id", "left")
            .select("id", "equipment_id", "unit_id", "technician_id", "scheduled_date",
                    "completed_date", "status", "type", "description", "notes", "cost",
                    "equipment", "technician", "unit"))


def returns_enriched(t: Tables) -> DataFrame:
    """Return inspections with their booking, model and borrower fields."""
    b = t.bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("booking_status"),
                          "start_date", "end_date", "quantity", "user_id", "equipment_id")
    eq = t.equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"),
                            F.col("code").alias("equipment_code"))
    us = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                        F.col("email").alias("user_email"))
    return (t.booking_return_inspections.join(b, "booking_id", "left")
            .join(eq, "equipment_id", "left").join(us, "user_id", "left")
            .select("id", "booking_id", "returned_by", "status", "notes", "checked_by",
                    "checked_at", "created_at", "booking_status", "start_date", "end_date",
                    "quantity", "user_id", "equipment_name", "equipment_code", "user_name",
                    "user_email"))


def units_with_booking_count(t: Tables) -> DataFrame:
    """Units with their model and the model's count of completed or active bookings.

    Bookings are counted per model first (a partial aggregate), so the join sees one
    row per model instead of every booking.
    """
    counts = (t.bookings.filter(F.col("status").isin("completed", "active"))
              .groupBy("equipment_id").agg(F.count("*").alias("booking_count")))
    eq = t.equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"),
                            F.col("code").alias("equipment_code"))
    return (t.equipment_units.select("id", "equipment_id", "unit_no", "unit_code", "status")
            .join(eq, "equipment_id", "left").join(counts, "equipment_id", "left")
            .select("id", "equipment_id", "unit_no", "unit_code", "status", "equipment_name",
                    "equipment_code",
                    F.coalesce(F.col("booking_count"), F.lit(0)).cast("bigint").alias("booking_count")))


ITEM_FIELDS = ["id", "item_type", "quantity", "notes", "equipment_id", "stock_item_id",
               "equipment_name", "equipment_code", "equipment_image_url", "equipment_dimensions",
               "equipment_weight", "stock_name", "stock_code", "stock_unit", "stock_image_url",
               "stock_category", "stock_location", "booking_id", "requisition_id",
               "fulfilled_quantity", "unit_ids", "unit_details"]


def request_documents(t: Tables) -> DataFrame:
    """One nested document per request: request columns, requester, and ``items``.

    Aggregation runs bottom-up: units per line first (sorted by unit_no, then id),
    then lines per request (sorted by created_at, then id), so each level's
    ``collect_list`` only ever holds one line's units or one request's lines.
    """
    # Lines and their units are dealt out by request from the start, so that neither is
    # shuffled again on the way into the document.
    items = t.user_request_items.repartition("request_id").distinct()
    unit_rows = t.equipment_units.select(
        F.col("id").alias("unit_id"), F.col("unit_code"), "serial_number", "unit_no",
        "dimension", "weight")
    details = (line_units(items).filter(F.col("line_id").isNotNull()).join(unit_rows, "unit_id")
               .repartition("request_id").groupBy("request_id", "line_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "unit_no", F.col("unit_id").alias("id"), "unit_code", "serial_number",
                   "dimension", "weight"))).alias("ud"))
               .select("request_id", F.struct("line_id", F.transform("ud", lambda u: F.struct(
                   u["id"].alias("id"), u["unit_code"].alias("unit_code"),
                   u["serial_number"].alias("serial_number"), u["unit_no"].alias("unit_no"),
                   u["dimension"].alias("dimension"), u["weight"].alias("weight"))).alias("unit_details")).alias("line"))
               .groupBy("request_id").agg(F.map_from_entries(F.collect_list("line")).alias("units_by_line")))
    eq = t.equipment.select(F.col("id").alias("equipment_id"), F.col("name").alias("equipment_name"),
                            F.col("code").alias("equipment_code"),
                            F.col("image_url").alias("equipment_image_url"),
                            F.col("dimensions").alias("equipment_dimensions"),
                            F.col("weight").alias("equipment_weight"))
    st = t.stock_items.select(F.col("id").alias("stock_item_id"), F.col("name").alias("stock_name"),
                              F.col("code").alias("stock_code"), F.col("unit").alias("stock_unit"),
                              F.col("image_url").alias("stock_image_url"),
                              F.col("category").alias("stock_category"),
                              F.col("location").alias("stock_location"))
    item_fields = [c for c in ITEM_FIELDS if c != "unit_details"]
    lines = (items.join(eq, "equipment_id", "left").join(st, "stock_item_id", "left")
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("created_at").alias("_created_at"), F.col("id").alias("_id"),
                 F.struct(*item_fields).alias("item")))).alias("ls"))
             .join(details, "request_id", "left")
             .select("request_id", F.transform("ls", lambda x: F.struct(
                 *[x["item"][c].alias(c) for c in item_fields],
                 F.coalesce(F.col("units_by_line")[x["_id"]], F.array()).alias("unit_details"))).alias("items")))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"),
                           F.col("department").alias("user_department"))
    req = t.user_requests
    return (req.join(users, "user_id", "left")
            .join(lines, req["id"] == lines["request_id"], "left")
            .select(*[req[c] for c in req.columns], "user_name", "user_email", "user_department",
                    F.coalesce(F.col("items"), F.array()).alias("items")))


def requisitions_with_items(t: Tables) -> DataFrame:
    """Supply requests (stock requisitions) with requester and lines in creation order."""
    items = t.user_request_items.filter(F.col("item_type") == "supply").distinct()
    st = t.stock_items.select(F.col("id").alias("stock_item_id"), F.col("name").alias("stock_name"),
                              F.col("code").alias("stock_code"), F.col("unit").alias("stock_unit"))
    lines = (items.join(st, "stock_item_id", "left")
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("created_at"), F.col("id"), "stock_item_id", "stock_name", "stock_code",
                 "stock_unit", "quantity", "fulfilled_quantity", "notes"))).alias("items")))
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("email").alias("user_email"),
                           F.col("department").alias("user_department"))
    req = t.user_requests.filter(F.col("type") == "supply").select(
        F.col("id").alias("request_id"), "user_id", "status", "purpose", "project_name",
        "created_at")
    return (req.join(users, "user_id", "left").join(lines, "request_id", "left")
            .select("request_id", "user_id", "user_name", "user_email", "user_department",
                    "status", "purpose", "project_name", "created_at",
                    F.coalesce(F.col("items"), F.array()).alias("items")))


def unit_booking_history(t: Tables) -> DataFrame:
    """The bookings each unit went out on, and how the latest inspection judged the return.

    The link is the request line that names both the booking and the unit; a cart booking
    has no such line, so nothing tells which units it held.
    """
    pairs = (t.user_request_items.filter(F.col("booking_id").isNotNull())
             .select(F.col("id").alias("line_id"), "request_id", "booking_id", F.explode(F.array_distinct("unit_ids")).alias("unit_id"))
             .dropDuplicates(["line_id", "unit_id"]))
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "unit_code")
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "user_id", "start_date", "end_date", "status")
    judged = t.booking_return_inspections.groupBy("booking_id").agg(F.max(F.struct("created_at", "id", "status")).alias("latest"))
    return (pairs.join(units, "unit_id").join(bookings, "booking_id").join(judged, "booking_id", "left")
            .select("unit_id", "line_id", "unit_code", "request_id", "booking_id", "user_id", "start_date", "end_date", "status",
                    F.col("latest.status").alias("inspection_status")))
