"""Counts, trends and listings over the domain tables.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
status or model that holds a large share of rows is pre-reduced in each task
before the shuffle. One-row results are built from one-row aggregates, never from
a global sort or a window without a partition key.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import (
    contains_like, month_key, ntz_literal, padded, to_utc_datetime,
)
from stockyard.schemas import NOT_HELD, OPEN_REQUEST
from stockyard.sources.tables import Tables

# Unit status buckets: the statuses that count as in use and as written off.
IN_USE_STATUSES = ["in-use", "reserved", "booked"]
WRITTEN_OFF_STATUSES = ["broken", "retired"]
KNOWN_BUCKETS = ["available", *IN_USE_STATUSES, "maintenance", *WRITTEN_OFF_STATUSES]


def _bucket_counts(status):
    s = F.col(status)
    return [
        F.count_if(s == "available").alias("available"),
        F.count_if(s.isin(IN_USE_STATUSES)).alias("in_use"),
        F.count_if(s == "maintenance").alias("maintenance"),
        F.count_if(s.isin(WRITTEN_OFF_STATUSES)).alias("rejected"),
        F.count_if(s.isNotNull() & ~s.isin(KNOWN_BUCKETS)).alias("others"),
    ]


def unit_status_buckets(t: Tables) -> DataFrame:
    """Per model (as named on units, known or not), unit counts per status bucket."""
    return (t.equipment_units.groupBy("equipment_id")
            .agg(F.count("*").alias("total"), *_bucket_counts("status")))


def dashboard_stats(t: Tables) -> DataFrame:
    """One row of dashboard counters over five tables.

    Each table is reduced to one row by its own partial/final aggregate; the rows
    are stacked and folded into one, so no join is needed.
    """
    cols = ["equipment_total", "equipment_available", "bookings_pending", "bookings_active",
            "maintenance_open", "stock_total", "units_total", "units_available", "units_in_use",
            "units_maintenance", "units_rejected", "units_other"]
    parts = [
        t.equipment.agg(F.count("*").alias("equipment_total"),
                        F.count_if(F.col("status") == "available").alias("equipment_available")),
        t.bookings.agg(F.count_if(F.col("status") == "pending").alias("bookings_pending"),
                       F.count_if(F.col("status") == "active").alias("bookings_active")),
        t.maintenance_records.agg(
            F.count_if(F.col("status").isin("scheduled", "in-progress")).alias("maintenance_open")),
        t.stock_items.agg(F.count("*").alias("stock_total")),
        t.equipment_units.agg(F.count("*").alias("units_total"), *[
            c.alias("units_" + n) for c, n in zip(_bucket_counts("status"),
                                                  ["available", "in_use", "maintenance", "rejected", "other"])]),
    ]
    stacked = None
    for p in parts:
        p = p.select(*[(F.col(c) if c in p.columns else F.lit(None).cast("bigint")).alias(c) for c in cols])
        stacked = p if stacked is None else stacked.unionByName(p)
    return stacked.agg(*[F.max(c).cast("bigint").alias(c) for c in cols])


def _overdue_condition(as_of):
    """end_date, read as midnight UTC at its start, is earlier than ``as_of``."""
    v = to_utc_datetime(as_of)
    day = v.date()
    at_midnight = v.time() == dt.time(0, 0)
    end = F.col("end_date")
    return end.isNotNull() & ((end < F.lit(day)) if at_midnight else (end <= F.lit(day)))


def request_kpis(t: Tables, as_of) -> DataFrame:
    """Equipment request counters at ``as_of``."""
    s = F.col("status")
    return (t.user_requests.filter(F.col("type") == "equipment")
            .agg(F.count_if(s == "in_use").alias("in_use"),
                 F.count_if((s == "in_use") & _overdue_condition(as_of)).alias("overdue"),
                 F.count_if(s.isin("pending_return", "returning")).alias("pending_return"),
                 F.count_if(s == "waiting_pickup").alias("waiting_pickup"),
                 F.count_if(s == "pending").alias("pending_approval")))


def overdue_requests(t: Tables, as_of) -> DataFrame:
    """Equipment requests in use past their end date, with requester and days overdue."""
    day = to_utc_datetime(as_of).date()
    users = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                           F.col("department").alias("user_department"))
    return (t.user_requests
            .filter((F.col("type") == "equipment") & (F.col("status") == "in_use") & _overdue_condition(as_of))
            .select(F.col("id").alias("request_id"), "user_id", "project_name", "end_date")
            .join(users, "user_id", "left")
            .select("request_id", "user_id", "user_name", "user_department", "project_name",
                    "end_date", F.datediff(F.lit(day), F.col("end_date")).alias("days_overdue")))


def _months_back(value, months: int) -> dt.datetime:
    v = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    total = v.year * 12 + (v.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return v.replace(year=year, month=month, day=min(v.day, last))


def monthly_request_stats(t: Tables, as_of) -> DataFrame:
    """Equipment requests per month since ``as_of`` minus twelve months (no upper bound)."""
    since = _months_back(as_of, 12)
    s = F.col("status")
    return (t.user_requests
            .filter((F.col("type") == "equipment") & (F.col("created_at") >= ntz_literal(since)))
            .groupBy(month_key("created_at").alias("month"))
            .agg(F.count("*").alias("total"), F.count_if(s == "completed").alias("completed"),
                 F.count_if(s == "rejected").alias("rejected")))


def request_calendar(t: Tables) -> DataFrame:
    """Dated equipment requests past approval, with the distinct model names on their lines."""
    eq = t.equipment.select(F.col("id").alias("equipment_id"), "name")
    names = (t.user_request_items.filter(F.col("item_type") == "equipment")
             .select("request_id", "equipment_id")
             .join(eq, "equipment_id", "left")
             .groupBy("request_id")
             .agg(F.array_sort(F.collect_set("name")).alias("names")))
    req = t.user_requests.filter(
        (F.col("type") == "equipment") & ~F.col("status").isin(NOT_HELD) & F.col("start_date").isNotNull())
    return (req.join(names, req["id"] == names["request_id"])
            .select(F.col("id").alias("request_id"), "status", "project_name", "start_date",
                    "end_date", "manifest_to", "purpose",
                    F.when(F.size("names") > 0, F.array_join("names", ", ")).alias("equipment_names")))


def approval_latency_monthly(t: Tables) -> DataFrame:
    """Per month of creation: approved requests, mean and max hours until approval."""
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("approved_at")) / 3.6e9
    return (t.user_requests.filter(F.col("approved_at").isNotNull())
            .groupBy(month_key("created_at").alias("month"))
            .agg(F.count("*").alias("approved"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).cast("double").alias("max_hours")))


def approx_distinct_borrowers_monthly(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per month: exact request count and a HyperLogLog++ estimate of distinct requesters.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps the estimate
    within 5% with a wide margin while each month's sketch stays a few KB.
    """
    return (t.user_requests.groupBy(month_key("created_at").alias("month"))
            .agg(F.count("*").alias("requests"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("borrowers")))


def loan_duration_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per start month: request count and approximate p50/p90 of planned loan days."""
    dur = F.datediff(F.col("end_date"), F.col("start_date"))
    pct = F.percentile_approx(dur, [0.5, 0.9], accuracy)
    return (t.user_requests
            .filter((F.col("type") == "equipment") & F.col("start_date").isNotNull()
                    & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
            .groupBy(month_key("start_date").alias("month"))
            .agg(F.count("*").alias("requests"), pct.alias("p"))
            .select("month", "requests", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90")))


def most_used_equipment(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` models on the most requests past approval (ties by smaller id).

    Counting uses distinct (request, model) pairs, so a request with several lines
    of one model counts once. The top ``k`` is a bounded top-k (each task keeps at
    most ``k`` rows), not a global sort.
    """
    reqs = t.user_requests.filter(~F.col("status").isin(NOT_HELD)).select(F.col("id").alias("request_id"))
    pairs = (t.user_request_items.filter((F.col("item_type") == "equipment") & F.col("equipment_id").isNotNull())
             .select("request_id", "equipment_id").distinct()
             .join(reqs, "request_id"))
    counts = pairs.groupBy("equipment_id").agg(F.count("*").alias("requests"))
    eq = t.equipment.select(F.col("id").alias("equipment_id"), "name")
    top = (counts.join(eq, "equipment_id")
           .orderBy(F.col("requests").desc(), F.col("equipment_id").asc()).limit(k))
    w = Window.orderBy(F.col("requests").desc(), F.col("equipment_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "equipment_id", "name", "requests")


def low_stock_alerts(t: Tables) -> DataFrame:
    """Active stock items whose balance is below their minimum."""
    s = t.stock_items
    return (s.filter((F.col("is_active").isNull() | F.col("is_active"))
                     & (F.col("quantity") < F.col("min_quantity")))
            .select("id", "code", "name", "quantity", "min_quantity",
                    (F.col("min_quantity") - F.col("quantity")).alias("shortfall")))


def maintenance_due(t: Tables, as_of, horizon_days: int = 0) -> DataFrame:
    """Models whose next maintenance falls on or before ``as_of`` + ``horizon_days``."""
    day = to_utc_datetime(as_of).date()
    due = F.coalesce(F.col("next_maintenance_date"),
                     F.date_add(F.col("last_maintenance_date"), F.col("maintenance_interval_days")))
    return (t.equipment.select(F.col("id").alias("equipment_id"), "code", "name", due.alias("due_date"))
            .filter(F.col("due_date").isNotNull()
                    & (F.col("due_date") <= F.lit(day + dt.timedelta(days=horizon_days))))
            .withColumn("days_overdue", F.datediff(F.lit(day), F.col("due_date"))))


def next_stock_code(t: Tables) -> DataFrame:
    """The highest numeric ``ST`` code and the next free one (numeric order, never cut)."""
    digits = F.regexp_extract(F.col("code"), r"^[Ss][Tt]([0-9]+)$", 1)
    number = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    return (t.stock_items.agg(F.max(number).alias("m"))
            .select(F.col("m").cast("bigint").alias("max_number"),
                    F.concat(F.lit("ST"), padded(F.coalesce(F.col("m").cast("bigint"), F.lit(0)) + 1, 3))
                     .alias("next_code")))


def next_document_numbers(t: Tables, as_of: dt.date) -> DataFrame:
    """The backload and manifest numbers that a document of ``as_of`` would get; none is taken.

    Backload numbers start anew each year, manifest numbers never do.
    """
    backload, manifest = f"EQ.BL/{as_of:%Y}-", f"EQ.{as_of:%Y}-"
    suffix = F.regexp_extract("backload_doc_no", rf"^EQ\.BL/{as_of:%Y}-([0-9]+)$", 1)
    after = lambda top: (F.coalesce(top, F.lit(0)) + 1).cast("bigint")
    return (t.user_requests.agg(after(F.max(suffix.try_cast("decimal(38,0)"))).alias("backload_seq"),
                                after(F.max("manifest_seq_no")).alias("manifest_seq"))
            .select("backload_seq", F.concat(F.lit(backload), padded("backload_seq", 4)).alias("backload_doc_no"),
                    "manifest_seq", F.concat(F.lit(manifest), padded("manifest_seq", 4)).alias("manifest_doc_no"),
                    F.concat(F.lit("ON/"), padded("manifest_seq", 3), F.lit(f"-{as_of:%d/%m/%Y}")).alias("manifest_ref")))


def search_equipment(t: Tables, search=None, category=None, status=None) -> DataFrame:
    """Equipment whose name, code or category contains ``search`` (any case; % and _ wild)."""
    df = t.equipment
    if search:
        df = df.filter(contains_like(search, "name", "code", "category"))
    if category is not None and category != "all":
        df = df.filter(F.col("category") == category)
    if status is not None and status != "all":
        df = df.filter(F.col("status") == status)
    return df.select("id", "name", "code", "category", "status", "quantity", "available_quantity",
                     "created_at")


def search_stock(t: Tables, search=None, category=None) -> DataFrame:
    """Stock items matching ``search`` like :func:`search_equipment`; 'all' is a real category."""
    df = t.stock_items
    if search:
        df = df.filter(contains_like(search, "name", "code", "category"))
    if category is not None:
        df = df.filter(F.col("category") == category)
    return df.select("id", "name", "code", "category", "unit", "quantity", "min_quantity", "is_active")


def paginate_equipment(t: Tables, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of equipment, newest first (ties by larger id), with the total count.

    The page is a bounded top-(page*limit) per task plus a merge; positions are
    numbered only over those rows. The total is a scalar subquery.
    """
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = t.equipment.select("id", "name", "code", "category", "created_at").orderBy(*order).limit(page * limit)
    total = t.equipment.select(F.count("*")).scalar()
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .filter(F.col("position") > (page - 1) * limit)
            .select("position", "id", "name", "code", "category", "created_at",
                    total.alias("total")))


def stock_history(t: Tables, k: int = 50) -> DataFrame:
    """The latest ``k`` restocks of every stock item (created_at desc, id desc).

    ``row_number() <= k`` is planned with a group limit that keeps at most ``k`` rows
    per item in each task before the shuffle, so a busy item does not move its whole
    ledger.
    """
    w = Window.partitionBy("stock_item_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (t.stock_additions.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("stock_item_id", F.col("rank").cast("int").alias("rank"), "id", "quantity_added",
                    "note", "added_by", "created_at"))


# Legacy role names and their current equivalents, as the user listing shows them.
LISTING_ROLES = {"manager": "executive", "technician": "dept_head", "employee": "user", "": "user"}


def list_users(t: Tables) -> DataFrame:
    """Users without credentials, legacy roles mapped to current ones."""
    role = F.col("role")
    expr = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in LISTING_ROLES.items() for x in kv]), role),
                      role)
    return t.users.select("id", "email", "name", expr.alias("role"), "department", "is_active", "created_at")


def lookup_login_users(t: Tables) -> DataFrame:
    """Each email seen on login attempts, resolved exactly to the smallest matching user id."""
    attempts = (t.access_log.filter((F.col("kind") == "login") & F.col("email").isNotNull())
                .groupBy("email").agg(F.count("*").alias("attempts")))
    users = t.users.groupBy("email").agg(F.min("id").alias("user_id"))
    return (attempts.join(users, "email", "left")
            .select("email", "user_id", F.col("user_id").isNotNull().alias("matched"), "attempts"))


PRIVILEGED_VIEWERS = ["admin", "executive", "dept_head"]


def visible_request_counts(t: Tables) -> DataFrame:
    """For each user, how many requests they may see: all if privileged, else their own."""
    own = t.user_requests.groupBy("user_id").agg(F.count("*").alias("own"))
    total = t.user_requests.select(F.count("*")).scalar()
    u = t.users.select(F.col("id").alias("viewer_id"), "role")
    return (u.join(own, u["viewer_id"] == own["user_id"], "left")
            .select("viewer_id", "role",
                    F.when(F.col("role").isin(PRIVILEGED_VIEWERS), total)
                     .otherwise(F.coalesce(F.col("own"), F.lit(0))).cast("bigint").alias("visible_requests")))


def row_access_report(t: Tables) -> DataFrame:
    """For each user, how many bookings and work orders they may read and change.

    Managers and admins handle all bookings; others read their own and change those still
    pending. Technicians read all work orders and change their own; admins change all.
    """
    everything = lambda df: df.select(F.count("*")).scalar()
    own = t.bookings.groupBy("user_id").agg(F.count("*").alias("own"), F.count_if(F.col("status") == "pending").alias("own_pending"))
    assigned = t.maintenance_records.groupBy("technician_id").agg(F.count("*").alias("assigned"))
    u = t.users.select(F.col("id").alias("viewer_id"), "role")
    role, count = F.col("role"), lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    handles_bookings = role.isin("manager", "admin")
    return (u.join(own, u["viewer_id"] == own["user_id"], "left").join(assigned, u["viewer_id"] == assigned["technician_id"], "left")
            .select(u["viewer_id"].alias("user_id"), "role",
                    count(F.when(handles_bookings, everything(t.bookings)).otherwise(F.col("own"))).alias("bookings_read"),
                    count(F.when(handles_bookings, everything(t.bookings)).otherwise(F.col("own_pending"))).alias("bookings_change"),
                    count(F.when(role.isin("technician", "admin"), everything(t.maintenance_records))).alias("work_orders_read"),
                    count(F.when(role == "admin", everything(t.maintenance_records))
                          .when(role == "technician", F.col("assigned"))).alias("work_orders_change")))


def equipment_counter_drift(t: Tables) -> DataFrame:
    """Models whose cached counters differ from a count of their units."""
    actual = (t.equipment_units.groupBy("equipment_id")
              .agg(F.count("*").alias("actual_quantity"),
                   F.count_if(F.col("status") == "available").alias("actual_available")))
    e = t.equipment.select(F.col("id").alias("equipment_id"), "quantity", "available_quantity")
    return (e.join(actual, "equipment_id", "left")
            .select("equipment_id", "quantity",
                    F.coalesce("actual_quantity", F.lit(0)).alias("actual_quantity"),
                    "available_quantity",
                    F.coalesce("actual_available", F.lit(0)).alias("actual_available"))
            .filter((F.col("quantity") != F.col("actual_quantity"))
                    | (F.col("available_quantity") != F.col("actual_available"))))


def duplicate_unit_codes(t: Tables) -> DataFrame:
    """Unit codes carried by two or more units, with their models and ids.

    Codes are counted first (a partial aggregate); only repeated codes have their
    ids collected.
    """
    units = t.equipment_units.filter(F.col("unit_code").isNotNull())
    repeated = (units.groupBy("unit_code").agg(F.count("*").alias("units"))
                .filter(F.col("units") >= 2))
    return (units.join(repeated, "unit_code", "left_semi")
            .groupBy("unit_code")
            .agg(F.count("*").alias("units"), F.countDistinct("equipment_id").alias("models"),
                 F.array_sort(F.collect_list("id")).alias("unit_ids")))


def unit_double_assignment(t: Tables) -> DataFrame:
    """Known units listed on two or more distinct open requests."""
    from stockyard.operators.enrich import line_units
    open_reqs = t.user_requests.filter(F.col("status").isin(OPEN_REQUEST)).select(F.col("id").alias("request_id"))
    # Most units are on one request only: they go before the units are looked up, so that
    # the join sorts the few that are left.
    shared = (line_units(t.user_request_items).select("unit_id", "request_id").join(open_reqs, "request_id", "left_semi")
              .groupBy("unit_id").agg(F.array_sort(F.collect_set("request_id")).alias("request_ids"))
              .filter(F.size("request_ids") >= 2))
    return (shared.join(t.equipment_units.select(F.col("id").alias("unit_id")).hint("merge"), "unit_id", "left_semi")
            .select("unit_id", F.size("request_ids").cast("bigint").alias("open_requests"), "request_ids"))


def recount_equipment(t: Tables) -> DataFrame:
    """Each model's counters recomputed from its units (0 when it has none)."""
    actual = (t.equipment_units.groupBy("equipment_id")
              .agg(F.count("*").alias("q"), F.count_if(F.col("status") == "available").alias("a")))
    return (t.equipment.select(F.col("id").alias("equipment_id"))
            .join(actual, "equipment_id", "left")
            .select("equipment_id", F.coalesce("q", F.lit(0)).cast("int").alias("quantity"),
                    F.coalesce("a", F.lit(0)).cast("int").alias("available_quantity")))


def recounted_equipment(t: Tables, only_models: DataFrame | None = None) -> DataFrame:
    """The next equipment table with counters recounted (all models, or ``only_models``)."""
    counts = recount_equipment(t)
    if only_models is not None:
        counts = counts.join(only_models.select("equipment_id").distinct(), "equipment_id", "left_semi")
    e = t.equipment
    c = counts.withColumnsRenamed({"equipment_id": "_eid", "quantity": "_new_quantity",
                                   "available_quantity": "_new_available_quantity"})
    recounted = F.col("_eid").isNotNull()
    return (e.join(c, e["id"] == c["_eid"], "left")
            .withColumn("quantity", F.when(recounted, F.col("_new_quantity")).otherwise(F.col("quantity")))
            .withColumn("available_quantity", F.when(recounted, F.col("_new_available_quantity"))
                        .otherwise(F.col("available_quantity")))
            .select(*e.columns))


def lookup(df: DataFrame, keys: DataFrame, by: str = "id") -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``by`` value is among ``keys``, and the keys that matched nothing.

    Both are semi/anti joins on the key, so no key list passes through the driver.
    """
    k = keys.select(F.col(by)).distinct()
    return df.join(k, by, "left_semi"), k.join(df.select(by), by, "left_anti")


def ordered_pick_lists(entries: DataFrame, project_status: str | None = "active") -> DataFrame:
    """All pick lists in the order in which forms show them, with each entry's position from 1.

    ``entries`` has list, category, name and created_at, and for brands ``display_order`` and for
    projects ``status``. Subcategories run by category (none last) and name, brands by display
    order and name, projects from the newest to the oldest, and all others by name. Only
    projects with ``project_status`` are kept; None or 'all' keeps every one.
    """
    kind = F.col("list")
    if project_status not in (None, "all"):
        entries = entries.filter((kind != "project") | F.coalesce(F.col("status") == project_status, F.lit(False)))
    of = lambda name, column: F.when(kind == name, F.col(column))
    order = Window.partitionBy("list").orderBy(F.asc_nulls_last(of("subcategory", "category")), of("brand", "display_order"),
                                               F.desc_nulls_last(of("project", "created_at")), "name")
    return entries.select("list", F.row_number().over(order).alias("position"), "category", "name")


# Booking statuses that hold units.
HOLDING_BOOKINGS = ["pending", "approved", "active"]


def overbooked_days(t: Tables) -> DataFrame:
    """Days on which a model's holding bookings ask for more units than it has.

    Each booking that holds units (pending, approved or active) covers the UTC days
    from its start date to its end date (none when the end precedes the start).
    Per model and day the held quantity is summed and compared with the model's
    unit count. A booking adds its quantity on its first day and takes it off after
    its last, and a running sum over those days gives what is held. Only overbooked
    stretches become one row per day, so a booking's length costs nothing by itself.
    """
    from stockyard.functions.columns import utc_date
    held = (t.bookings.filter(F.col("status").isin(HOLDING_BOOKINGS) & F.col("equipment_id").isNotNull())
            .select("equipment_id", F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
                    utc_date("start_date").alias("d0"), utc_date("end_date").alias("d1"))
            .filter(F.col("d1") >= F.col("d0")))
    changes = (held.select("equipment_id", F.explode(F.array(
                   F.struct(F.col("d0").alias("day"), F.col("quantity").alias("quantity"), F.lit(1).alias("bookings")),
                   F.struct(F.date_add("d1", 1).alias("day"), (-F.col("quantity")).alias("quantity"), F.lit(-1).alias("bookings")))).alias("c"))
               .groupBy("equipment_id", "c.day").agg(F.sum("c.quantity").alias("quantity"), F.sum("c.bookings").alias("bookings")))
    by_day = Window.partitionBy("equipment_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = changes.select("equipment_id", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
                               F.sum("quantity").over(so_far).alias("booked_quantity"), F.sum("bookings").over(so_far).alias("bookings"))
    units = t.equipment_units.groupBy("equipment_id").agg(F.count("*").alias("units"))
    return (stretches.join(units, "equipment_id", "left")
            .withColumn("units", F.coalesce("units", F.lit(0)))
            .filter((F.col("booked_quantity") > F.col("units")) & (F.col("bookings") > 0))
            .select("equipment_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "booked_quantity",
                    "bookings", "units", (F.col("booked_quantity") - F.col("units")).alias("over_by")))


def unit_utilisation_monthly(t: Tables) -> DataFrame:
    """Per model and month: unit-days out on requests against unit-days owned.

    A unit is out from its request's start date to its end date, inclusive, for
    each request past approval that lists it (a unit on two overlapping requests
    counts twice, as it was promised twice). Only requests with both dates and an
    end not before the start count. Each (unit, request) is expanded over the
    months its dates touch, clipped to the month, so work grows with unit-months.
    Owned unit-days are the model's current unit count times the days in the month.
    """
    from stockyard.operators.enrich import held_units
    held = (held_units(t, ["start_date", "end_date"])
            .filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                    & (F.col("end_date") >= F.col("start_date")))
            .select("unit_id", "request_id", "start_date", "end_date").distinct())
    units = t.equipment_units.select(F.col("id").alias("unit_id"), "equipment_id")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    spans = (held.join(units, "unit_id")
             .select("equipment_id", "start_date", "end_date", F.explode(months).alias("month_start"))
             .withColumn("month_end", F.last_day("month_start"))
             .withColumn("days", F.datediff(F.least("end_date", "month_end"),
                                            F.greatest("start_date", "month_start")) + 1))
    out = spans.groupBy("equipment_id", "month_start").agg(F.sum("days").alias("unit_days_out"))
    owned = t.equipment_units.groupBy("equipment_id").agg(F.count("*").alias("units"))
    return (out.join(owned, "equipment_id")
            .select("equipment_id", F.date_format("month_start", "yyyy-MM").alias("month"),
                    F.col("unit_days_out").cast("bigint").alias("unit_days_out"),
                    (F.col("units") * F.dayofmonth(F.last_day("month_start"))).cast("bigint").alias("unit_days_owned"))
            .withColumn("utilisation", F.col("unit_days_out") / F.col("unit_days_owned")))
