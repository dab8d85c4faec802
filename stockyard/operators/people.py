"""Jobs about user accounts: merging duplicates, and everything the tables hold about a person."""
from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.result import JobResult
from stockyard.sources.tables import Tables

# Columns that name a user, per table.
USER_COLUMNS = {
    "user_requests": ["user_id", "approved_by", "fulfilled_by"],
    "bookings": ["user_id", "approved_by"],
    "booking_return_inspections": ["returned_by", "checked_by"],
    "maintenance_records": ["technician_id"],
    "stock_additions": ["added_by"],
}


def merge_duplicate_users(t: Tables) -> JobResult:
    """Merge accounts whose emails differ only in case or outer blanks, with all that refers to them.

    The account created first stays (the smaller id on ties); accounts without an email are
    nobody's duplicate. The report has one row per removed account: the one kept, and how many
    stored references moved there. The next snapshot of every referring table is written.
    """
    email = F.lower(F.trim("email"))
    users = t.users.select("id", "created_at", email.alias("email")).filter(F.col("email") != "")
    first = users.groupBy("email").agg(F.min(F.struct("created_at", "id")).alias("kept"), F.count("*").alias("accounts")).filter("accounts > 1")
    merged = (users.join(first.select("email", F.col("kept.id").alias("kept_id")), "email")
              .filter("id != kept_id").groupBy(F.col("id").alias("removed_id")).agg(F.min("kept_id").alias("kept_id")))

    def moved(name: str) -> DataFrame:
        """``t[name]`` with removed accounts replaced in every column that names a user."""
        df = t[name]
        for c in USER_COLUMNS[name]:
            replaced = merged.select(F.col("removed_id").alias(c), F.col("kept_id").alias("_kept"))
            df = df.join(replaced, c, "left").withColumn(c, F.coalesce("_kept", c)).drop("_kept")
        return df.select(t[name].columns)

    named = [t[name].select(F.explode(F.array_compact(F.array(*columns))).alias("removed_id")) for name, columns in USER_COLUMNS.items()]
    counts = reduce(DataFrame.unionByName, [ids.groupBy("removed_id").agg(F.count("*").alias("moved")) for ids in named])
    counts = counts.groupBy("removed_id").agg(F.sum("moved").alias("moved"))
    report = merged.join(counts, "removed_id", "left").select("removed_id", "kept_id", F.coalesce("moved", F.lit(0)).cast("long").alias("moved"))
    kept = t.users.join(merged.select(F.col("removed_id").alias("id")), "id", "left_anti")
    return JobResult(report, tables={"users": kept.select(t.users.columns), **{name: moved(name) for name in USER_COLUMNS}})


def user_dossiers(t: Tables) -> DataFrame:
    """One row per user with all their requests, bookings and work orders, latest first, and counts of log-ins and page visits.

    All four sources are grouped together once: each contributes rows that fill one of the
    columns. Visits are counted before, so that only one number per user and kind travels.
    """
    # The order of the lists comes first in each entry.
    parts = {
        "requests": (t.user_requests, "user_id", ["created_at", "id"], ["id", "type", "status", "project_name", "created_at"]),
        "bookings": (t.bookings, "user_id", ["created_at", "id"], ["id", "equipment_id", "quantity", "status", "created_at"]),
        "work_orders": (t.maintenance_records, "technician_id", ["scheduled_date", "id"], ["id", "equipment_id", "status", "scheduled_date"]),
    }
    entry = {name: F.struct(F.struct(*order).alias("at"), F.struct(*fields).alias("entry")) for name, (_, _, order, fields) in parts.items()}
    rows = [df.filter(F.col(owner).isNotNull()).select(F.col(owner).alias("user_id"), entry[name].alias(name)) for name, (df, owner, _, _) in parts.items()]
    visits = t.access_log.filter(F.col("user_id").isNotNull()).select("id", "user_id", "kind").dropDuplicates(["id"])
    rows.append(visits.groupBy("user_id").agg(F.count_if(F.col("kind") == "login").alias("logins"), F.count_if(F.col("kind") == "page").alias("page_visits")))
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    latest = lambda name: F.transform(F.sort_array(F.collect_list(name), asc=False), lambda e: e["entry"]).alias(name)
    per_user = tagged.groupBy("user_id").agg(*map(latest, parts), F.sum("logins").alias("logins"), F.sum("page_visits").alias("page_visits"))
    known = t.users.select(F.col("id").alias("user_id"), "name", "email").join(per_user, "user_id", "left")
    types = dict(per_user.dtypes)
    lists = [F.coalesce(F.col(name), F.array().cast(types[name])).alias(name) for name in parts]
    return known.select("user_id", "name", "email", *lists, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("logins", "page_visits")))
