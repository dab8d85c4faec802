"""Whole-table jobs: role remapping, overdue sweep, validation, load, insert, patch."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.functions.columns import to_utc_datetime
from stockyard.operators.result import JobResult
from stockyard.schemas import ALL_TABLES, DOMAIN_TABLES, DOMAINS, FOREIGN_KEYS, REQUIRED, UNIQUE
from stockyard.sources.tables import Tables, read_table

# Role mapping schemes: what the application, the legacy listing and the role
# migration each call a stored role. Unlisted values are kept.
ROLE_SCHEMES = {
    "app": {None: "user", "": "user", "manager": "executive", "technician": "dept_head", "employee": "user"},
    "legacy": {None: "employee", "": "employee", "executive": "manager", "dept_head": "technician",
               "user": "employee"},
    "migration": {"manager": "dept_head", "employee": "user", "technician": "user"},
}


def remap_roles(t: Tables, scheme: str = "app") -> JobResult:
    """Rewrite roles under ``scheme`` ('app', 'legacy' or 'migration')."""
    mapping = ROLE_SCHEMES[scheme]
    role = F.col("role")
    expr = role
    for old, new in mapping.items():
        cond = role.isNull() if old is None else (role == old)
        expr = F.when(cond, F.lit(new)).otherwise(expr)
    report = t.users.select("id", role.alias("old_role"), expr.alias("role"))
    users = t.users.withColumn("role", expr)
    return JobResult(report, tables={"users": users})


def flag_overdue_maintenance(t: Tables, as_of) -> JobResult:
    """Scheduled work orders dated before the UTC day of ``as_of`` become overdue."""
    day = to_utc_datetime(as_of).date()
    m = t.maintenance_records
    overdue = (F.col("status") == "scheduled") & (F.col("scheduled_date") < F.lit(day))
    report = m.select("id", F.col("status").alias("old_status"),
                      F.when(overdue, F.lit("overdue")).otherwise(F.col("status")).alias("status"),
                      F.coalesce(overdue, F.lit(False)).alias("changed"))
    return JobResult(report, tables={"maintenance_records": m.withColumn(
        "status", F.when(overdue, F.lit("overdue")).otherwise(F.col("status")))})


def _violations(t: Tables) -> DataFrame:
    """Every offending row as (table_name, rule, column_name, row_id)."""
    parts = []
    for table, cols in REQUIRED.items():
        for c in cols:
            parts.append(t[table].filter(F.col(c).isNull())
                         .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                                 F.lit(c).alias("column_name"), F.col("id").alias("row_id")))
    for (table, c), allowed in DOMAINS.items():
        parts.append(t[table].filter(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
                     .select(F.lit(table), F.lit("domain"), F.lit(c), F.col("id")))
    unique_checks = [(name, "id") for name in ["users", "equipment", "equipment_units", "bookings",
                                               "maintenance_records", "stock_items", "stock_additions",
                                               "user_requests", "user_request_items"]]
    unique_checks += [(table, c) for table, cols in UNIQUE.items() for c in cols]
    for table, c in unique_checks:
        df = t[table]
        shared = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
        parts.append(df.join(shared.select(c), c, "left_semi")
                     .select(F.lit(table), F.lit("unique"), F.lit(c), F.col("id")))
    for (table, c), ref in FOREIGN_KEYS.items():
        ids = t[ref].select(F.col("id").alias(c)).distinct()
        parts.append(t[table].filter(F.col(c).isNotNull()).join(ids, c, "left_anti")
                     .select(F.lit(table), F.lit("orphan"), F.lit(c), F.col("id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def validate_tables(t: Tables) -> JobResult:
    """Counts of rows breaking not-null, domain, unique and foreign-key rules."""
    offending = _violations(t)
    report = offending.groupBy("table_name", "rule", "column_name").agg(F.count("*").alias("violations"))
    return JobResult(report, tables={"violations": offending})


# Tables that every layout has; older ones may lack others, which then read as empty.
CORE_TABLES = {"users", "equipment"}


def load_domain_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the twelve domain tables with their declared schemas and write them typed.

    Returns rows read per table, counted on the written tables, so the report and
    the output agree by construction.
    """
    counts = []
    for name in DOMAIN_TABLES:
        df = read_table(spark, source, name, fmt, optional=name not in CORE_TABLES)
        location = f"{target.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(location)
        counts.append(spark.read.schema(ALL_TABLES[name]).parquet(location)
                      .select(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Defaults applied to inserted rows, per table, for columns the rows leave NULL.
INSERT_DEFAULTS = {
    "users": {"is_active": True, "role": "user"},
    "equipment": {"quantity": 1, "available_quantity": 1, "maintenance_interval_days": 90, "images": "[]",
                  "documents": "[]", "status": "available"},
    "stock_items": {"unit": "ชิ้น", "quantity": 0, "min_quantity": 0, "max_quantity": 0, "is_active": True},
    "maintenance_records": {"status": "scheduled"},
}
# Unique keys checked on insert, per table.
INSERT_KEYS = {"users": "email", "equipment": "code", "stock_items": "code"}


def insert_rows(t: Tables, table: str, rows: DataFrame, order_col: str, as_of) -> JobResult:
    """Append ``rows`` to ``table`` with defaults and generated ids.

    A row whose unique key equals an existing row's, or an earlier row's in
    ``order_col`` order, is rejected. Ids are a hash of the table name and the row's unique
    key (its order value in tables without one), so a re-run gives the same ids.
    """
    schema = ALL_TABLES[table]
    key = INSERT_KEYS.get(table)
    stamp = F.lit(to_utc_datetime(as_of)).cast("timestamp")
    df = rows
    for c, v in INSERT_DEFAULTS.get(table, {}).items():
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(v)) if c in df.columns else F.lit(v))
    df = (df.withColumn("id", F.abs(F.xxhash64(F.lit(table), F.col(key or order_col).cast("string"))))
            .withColumn("created_at", stamp).withColumn("updated_at", stamp))
    if key:
        existing = t[table].select(F.col(key)).distinct().withColumn("_exists", F.lit(True))
        w = Window.partitionBy(key).orderBy(order_col)
        df = (df.join(existing, key, "left")
                .withColumn("_nth", F.row_number().over(w))
                .withColumn("reason", F.when(F.col(key).isNull(), "missing_key")
                            .when(F.col("_exists"), "exists").when(F.col("_nth") > 1, "duplicate")))
    else:
        df = df.withColumn("reason", F.lit(None).cast("string"))
    ok = df.filter(F.col("reason").isNull())
    new_rows = ok.select(*[(F.col(f.name) if f.name in ok.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    report = df.select("id", *([key] if key else []), (F.col("reason").isNull()).alias("inserted"), "reason")
    return JobResult(report, appends={table: new_rows}, rejects=df.filter(F.col("reason").isNotNull()))


# Fields a partial update may change, per table.
PATCHABLE = {
    "equipment": ["name", "code", "category", "subcategory", "description", "location", "status", "image_url",
                  "specifications", "next_maintenance_date", "last_maintenance_date", "maintenance_interval_days",
                  "weight", "unit", "accessories", "trade_name", "serial_number", "dimensions"],
    "equipment_units": ["unit_code", "serial_number", "status", "notes", "dimension", "weight"],
    "stock_items": ["name", "code", "category", "unit", "min_quantity", "max_quantity", "location", "description",
                    "image_url", "is_active", "brand", "document_url"],
    "users": ["name", "role", "department", "avatar_url", "is_active"],
    "maintenance_records": ["scheduled_date", "completed_date", "status", "type", "description", "notes", "cost",
                            "technician_id"],
    "bookings": ["start_date", "end_date", "purpose", "status", "quantity"],
}


def patch_records(t: Tables, table: str, patches: DataFrame) -> JobResult:
    """Apply partial updates: ``patches`` has id, ts, seq, ``set_fields`` and value columns.

    A field changes only when it is allow-listed and named in ``set_fields``: then
    the latest patch (ts, seq) naming it decides, and an explicit NULL clears it.
    Fields not named keep their value. ``updated_at`` becomes the latest patch's ts.
    """
    allowed = [c for c in PATCHABLE[table] if c in patches.columns]
    order = F.struct("ts", "seq")
    aggs = [F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains("set_fields", c), order)).alias("_p_" + c)
            for c in allowed]
    per_id = patches.groupBy("id").agg(*aggs, F.max("ts").alias("_ts"), F.count("*").alias("patches"))
    base = t[table]
    known = base.select("id").distinct()
    per_id = per_id.join(known, "id", "left_semi")
    j = base.join(per_id, "id", "left")
    cols = []
    for f in base.schema.fields:
        if f.name in allowed:
            p = F.col("_p_" + f.name)
            cols.append(F.when(p.isNotNull(), p["v"].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        elif f.name == "updated_at":
            cols.append(F.coalesce(F.col("_ts"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(f.name))
    nxt = j.select(*cols)
    changed = F.array_compact(F.array(*[F.when(F.col("_p_" + c).isNotNull(), F.lit(c)) for c in allowed]))
    report = per_id.select(F.lit(table).alias("table_name"), "id", "patches", changed.alias("fields_set"),
                           F.col("_ts").alias("updated_at"))
    unknown = patches.join(known, "id", "left_anti").select("id", "ts", "seq", F.lit("unknown_id").alias("reason"))
    return JobResult(report, tables={table: nxt}, rejects=unknown)


def upsert(df: DataFrame, rows: DataFrame, key: list[str], mode: str, order_col: str = "updated_at") -> DataFrame:
    """Merge ``rows`` into ``df`` on ``key``.

    ``mode='insert_if_absent'``: keys already present keep their row (and id); new
    keys take their earliest row in ``order_col`` order. ``mode='last_wins'``: each
    key takes the latest row among the existing one and the new ones.
    """
    rows = rows.select(*df.columns)
    if mode == "insert_if_absent":
        first = rows.groupBy(*key).agg(F.min_by(F.struct(*[c for c in df.columns]), F.col(order_col)).alias("_r"))
        new = first.select("_r.*").join(df.select(*key), key, "left_anti")
        return df.unionByName(new)
    if mode == "last_wins":
        both = df.unionByName(rows)
        latest = both.groupBy(*key).agg(F.max_by(F.struct(*[c for c in df.columns]), F.col(order_col)).alias("_r"))
        return latest.select("_r.*")
    raise ValueError(f"unknown upsert mode: {mode}")


def delete_rows(df: DataFrame, ids: DataFrame, by: str = "id") -> tuple[DataFrame, DataFrame]:
    """The next table without rows whose ``by`` is in ``ids``, and the ids that matched nothing."""
    k = ids.select(F.col(by)).distinct()
    return df.join(k, by, "left_anti"), k.join(df.select(by), by, "left_anti")
