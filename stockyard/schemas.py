"""Declared schemas of the domain tables, value domains and command actions.

Every table is read with an explicit ``StructType`` so that older file layouts
(missing columns) conform to the current one and no job ever infers a schema.
"""
from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

S, L, I, B = StringType(), LongType(), IntegerType(), BooleanType()
TS, NTZ, D, DEC = TimestampType(), TimestampNTZType(), DateType(), DecimalType(10, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


USERS = _schema(
    ("id", L), ("email", S), ("name", S), ("role", S), ("department", S), ("avatar_url", S),
    ("is_active", B), ("created_at", TS), ("updated_at", TS))

EQUIPMENT = _schema(
    ("id", L), ("name", S), ("code", S), ("category", S), ("subcategory", S), ("description", S),
    ("location", S), ("status", S), ("quantity", I), ("available_quantity", I), ("image_url", S),
    ("specifications", S), ("last_maintenance_date", D), ("next_maintenance_date", D),
    ("maintenance_interval_days", I), ("weight", S), ("unit", S), ("accessories", S),
    ("received_date", D), ("document_url", S), ("trade_name", S), ("serial_number", S),
    ("dimensions", S), ("images", S), ("documents", S), ("created_at", TS), ("updated_at", TS))

EQUIPMENT_UNITS = _schema(
    ("id", L), ("equipment_id", L), ("unit_no", I), ("unit_code", S), ("serial_number", S),
    ("status", S), ("total_usage_hours", DEC), ("notes", S), ("dimension", S), ("weight", S),
    ("created_at", TS), ("updated_at", TS))

STOCK_ITEMS = _schema(
    ("id", L), ("name", S), ("code", S), ("category", S), ("unit", S), ("quantity", I),
    ("min_quantity", I), ("max_quantity", I), ("location", S), ("description", S),
    ("image_url", S), ("is_active", B), ("brand", S), ("document_url", S),
    ("created_at", TS), ("updated_at", TS))

STOCK_ADDITIONS = _schema(
    ("id", L), ("stock_item_id", L), ("quantity_added", I), ("note", S), ("added_by", L),
    ("created_at", TS))

MANIFEST_FIELDS = ["no", "seq_no", "rev_no", "doc_no", "date", "to", "attn", "cc", "carrier",
                   "truck", "on", "ref", "responsible", "customer", "project", "department"]
BACKLOAD_FIELDS = ["no", "doc_no", "ref", "date", "to", "attn", "cc", "carrier", "truck", "on",
                   "responsible", "location", "project", "department"]


def _prefixed(prefix, fields):
    types = {"seq_no": I, "rev_no": I, "date": D}
    return [(f"{prefix}_{f}", types.get(f, S)) for f in fields]


USER_REQUESTS = _schema(
    ("id", L), ("user_id", L), ("type", S), ("purpose", S), ("status", S), ("approved_by", L),
    ("approved_at", NTZ), ("rejected_reason", S), ("fulfilled_by", L), ("fulfilled_at", NTZ),
    ("project_name", S), ("start_date", D), ("end_date", D), ("return_notes", S),
    *_prefixed("manifest", MANIFEST_FIELDS), *_prefixed("backload", BACKLOAD_FIELDS),
    ("created_at", NTZ), ("updated_at", NTZ))

USER_REQUEST_ITEMS = _schema(
    ("id", L), ("request_id", L), ("item_type", S), ("equipment_id", L), ("stock_item_id", L),
    ("quantity", I), ("notes", S), ("booking_id", L), ("requisition_id", L),
    ("fulfilled_quantity", I), ("unit_ids", ArrayType(L)), ("created_at", NTZ))

BOOKINGS = _schema(
    ("id", L), ("equipment_id", L), ("user_id", L), ("quantity", I), ("start_date", TS),
    ("end_date", TS), ("purpose", S), ("status", S), ("booking_source", S), ("approved_by", L),
    ("approved_at", TS), ("rejection_reason", S), ("created_at", TS), ("updated_at", TS))

BOOKING_RETURN_INSPECTIONS = _schema(
    ("id", L), ("booking_id", L), ("returned_by", L), ("status", S), ("notes", S),
    ("checked_by", L), ("checked_at", TS), ("created_at", TS))

MAINTENANCE_RECORDS = _schema(
    ("id", L), ("equipment_id", L), ("unit_id", L), ("technician_id", L), ("scheduled_date", D),
    ("completed_date", D), ("status", S), ("type", S), ("description", S), ("notes", S),
    ("cost", DEC), ("created_at", TS), ("updated_at", TS))

COMMAND_LOG = _schema(
    ("command_id", S), ("seq", L), ("ts", TS), ("action", S), ("request_id", L), ("actor_id", L),
    ("payload", S))

ACCESS_LOG = _schema(
    ("id", L), ("ts", TS), ("ip", S), ("kind", S), ("user_id", L), ("email", S), ("success", B),
    ("page", S))

SETTINGS = _schema(("key", S), ("value", S), ("updated_at", TS))

REQUISITIONS = _schema(
    ("id", S), ("user_id", L), ("request_id", L), ("status", S), ("notes", S), ("created_at", TS))

REQUISITION_ITEMS = _schema(
    ("id", S), ("requisition_id", S), ("line_id", L), ("stock_item_id", L), ("quantity", I),
    ("created_at", TS))

INSPECTION_IMAGES = _schema(
    ("id", S), ("request_id", L), ("filename", S), ("mimetype", S), ("data", BinaryType()),
    ("created_at", TS))

PICK_LISTS = _schema(
    ("list", S), ("category", S), ("name", S), ("first_command_id", S), ("created_at", COMMAND_LOG["ts"].dataType))

# The twelve tables every dataset carries, with their declared schemas.
DOMAIN_TABLES = {
    "users": USERS,
    "equipment": EQUIPMENT,
    "equipment_units": EQUIPMENT_UNITS,
    "stock_items": STOCK_ITEMS,
    "stock_additions": STOCK_ADDITIONS,
    "user_requests": USER_REQUESTS,
    "user_request_items": USER_REQUEST_ITEMS,
    "bookings": BOOKINGS,
    "booking_return_inspections": BOOKING_RETURN_INSPECTIONS,
    "maintenance_records": MAINTENANCE_RECORDS,
    "command_log": COMMAND_LOG,
    "access_log": ACCESS_LOG,
}

# Tables that jobs create; they read as empty when a dataset does not have them yet.
DERIVED_TABLES = {
    "settings": SETTINGS,
    "requisitions": REQUISITIONS,
    "requisition_items": REQUISITION_ITEMS,
    "inspection_images": INSPECTION_IMAGES,
    "pick_lists": PICK_LISTS,
}

ALL_TABLES = {**DOMAIN_TABLES, **DERIVED_TABLES}

# Workflow actions the command log may carry; anything else is an unknown action.
ACTIONS = [
    "create_request", "approve_request", "reject_request", "fulfill", "receive",
    "start_return", "return", "complete", "cancel_request", "delete_request",
    "direct_manifest", "revise_manifest", "record_backload", "create_booking",
    "approve_booking", "reject_booking", "cancel_booking", "open_return", "inspect_return",
    "start_maintenance", "complete_maintenance", "add_stock", "add_unit", "remove_unit",
    "upsert_name", "save_permissions",
]

# Allowed values per column, as declared by the source schema and its status flows.
DOMAINS = {
    ("users", "role"): ["admin", "executive", "dept_head", "user", "manager", "technician", "employee"],
    ("equipment", "status"): ["available", "booked", "in-use", "maintenance", "broken"],
    ("equipment_units", "status"): ["available", "in-use", "maintenance", "broken", "retired",
                                    "reserved", "booked"],
    ("bookings", "status"): ["pending", "approved", "rejected", "active", "completed",
                             "cancelled", "returning"],
    ("user_requests", "status"): ["pending", "approved", "rejected", "waiting_pickup", "in_use",
                                  "pending_return", "returning", "completed", "cancelled",
                                  "fulfilled"],
    ("user_requests", "type"): ["equipment", "supply"],
    ("user_request_items", "item_type"): ["equipment", "supply"],
}

# Columns that must never be null, per table.
REQUIRED = {
    "users": ["email", "name", "role"],
    "equipment": ["name", "code", "category", "status"],
    "equipment_units": ["equipment_id", "unit_no", "status"],
    "bookings": ["user_id", "start_date", "end_date", "purpose", "status"],
    "stock_items": ["name", "code"],
    "user_requests": ["type", "purpose", "status"],
    "user_request_items": ["item_type"],
}

# Columns whose values must be unique, per table (besides each table's id).
UNIQUE = {"users": ["email"], "equipment": ["code"], "stock_items": ["code"]}

# Foreign keys checked for orphans: (table, column) -> referenced table.
FOREIGN_KEYS = {
    ("equipment_units", "equipment_id"): "equipment",
    ("bookings", "equipment_id"): "equipment",
    ("user_request_items", "request_id"): "user_requests",
    ("stock_additions", "stock_item_id"): "stock_items",
}

# Request statuses that mean a request has gone past approval and may hold units.
NOT_HELD = ["pending", "rejected"]
OPEN_REQUEST = ["waiting_pickup", "in_use", "pending_return", "returning"]
