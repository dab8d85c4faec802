"""Plans for the weeks ahead: which units a request will get, routine service, and stock to order."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.columns import to_utc_datetime
from stockyard.functions.scan import ordered_rank, running_sum_min
from stockyard.operators.result import JobResult
from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables


def allocate_units(t: Tables) -> DataFrame:
    """Free units that each line of an approved request would get if all were fulfilled now.

    Per model, lines are served by start date (none last), request id and line id, and take
    free units by unit number and id. One row per line: its units in hand-out order and how
    many are missing.

    Both sides are numbered along one scale per model: a line asks for the positions after
    the demand of all lines before it, a unit stands at its rank. Only positions that a unit
    stands at are joined, so a line that asks for far too much costs nothing. The numbering
    works in pieces, so that a model on most lines does not end up in one task.
    """
    approved = t.user_requests.filter(F.col("status") == "approved").select(F.col("id").alias("request_id"), "start_date")
    lines = (t.user_request_items
             .filter((F.col("item_type") == "equipment") & F.col("equipment_id").isNotNull() & (F.col("quantity") > 0))
             .select(F.col("id").alias("line_id"), "request_id", "equipment_id", "quantity").dropDuplicates(["line_id"])
             .join(approved, "request_id").withColumn("mark", F.lit(False)))
    # Undated lines come last, in pieces of neighbouring request ids.
    piece = F.coalesce(F.unix_date("start_date").cast("long"), F.lit(1 << 32) + F.floor(F.col("request_id") / 4096))
    demand = running_sum_min(lines, ["equipment_id"], [F.asc_nulls_last("start_date"), F.col("request_id"), F.col("line_id")],
                             piece, "quantity", "mark")
    free = t.equipment_units.filter(F.col("status") == "available").select("equipment_id", F.col("id").alias("unit_id"), "unit_no")
    ranked = ordered_rank(free, ["equipment_id"], ["unit_no", "unit_id"], F.floor(F.col("unit_no") / 1024), "position")
    supply = free.groupBy("equipment_id").agg(F.count("*").alias("supply"))
    served = (demand.join(supply, "equipment_id", "left")
              .withColumn("before", F.col("run_sum") - F.col("quantity"))
              .withColumn("last", F.least("run_sum", F.coalesce("supply", F.lit(0)))))
    wanted = served.filter("last > before").select("line_id", "equipment_id", F.explode(F.sequence(F.col("before") + 1, F.col("last"))).alias("position"))
    given = (wanted.join(ranked, ["equipment_id", "position"]).groupBy("line_id")
             .agg(F.array_sort(F.collect_list(F.struct("position", "unit_id"))).alias("units")))
    return served.join(given, "line_id", "left").select(
        "line_id", "request_id", "equipment_id", "quantity",
        F.coalesce(F.col("units.unit_id"), F.array().cast("array<bigint>")).alias("unit_ids"),
        (F.col("quantity") - F.greatest(F.col("last") - F.col("before"), F.lit(0))).cast("int").alias("missing"))


def schedule_maintenance(t: Tables, as_of: dt.date, horizon_days: int = 365) -> JobResult:
    """Routine work orders due from ``as_of`` to ``horizon_days`` later, one per model and date.

    A model is due on its next maintenance date, or its interval after the last one; an
    overdue service is planned for ``as_of``. Later ones follow at the model's interval.
    Dates that already have a routine order, in whatever state, are left out, so running the
    job again adds nothing. Ids are a hash of model and date.
    """
    start, end = F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon_days))
    interval = F.col("maintenance_interval_days")
    due = F.coalesce("next_maintenance_date", F.date_add("last_maintenance_date", interval))
    models = t.equipment.select(F.col("id").alias("equipment_id"), interval.alias("every"), due.alias("due")).withColumn("first", F.greatest("due", start))
    steps = F.when(F.col("every") >= 1, F.floor(F.datediff(end, F.col("first")) / F.col("every"))).otherwise(0).cast("int")
    planned = (models.filter(F.col("due").isNotNull() & (F.col("first") <= end))
               .select("equipment_id", "due", "first", "every", F.explode(F.sequence(F.lit(0), steps)).alias("nth"))
               .select("equipment_id", F.expr("date_add(first, if(nth = 0, 0, nth * every))").alias("scheduled_date"),
                       ((F.col("nth") == 0) & (F.col("due") < start)).alias("overdue"))
               .dropDuplicates(["equipment_id", "scheduled_date"]))
    existing = t.maintenance_records.filter(F.col("type") == "routine").select("equipment_id", "scheduled_date")
    report = planned.join(existing, ["equipment_id", "scheduled_date"], "left_anti")
    stamp = F.lit(to_utc_datetime(as_of.isoformat())).cast("timestamp")
    values = {"id": F.abs(F.xxhash64(F.lit("routine"), "equipment_id", "scheduled_date")), "equipment_id": F.col("equipment_id"),
              "scheduled_date": F.col("scheduled_date"), "status": F.lit("scheduled"), "type": F.lit("routine"),
              "description": F.lit("Routine service"), "created_at": stamp, "updated_at": stamp}
    orders = report.select([values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ALL_TABLES["maintenance_records"].fields])
    return JobResult(report, appends={"maintenance_records": orders})


def stock_demand_forecast(t: Tables, as_of: dt.date, months: int = 12) -> DataFrame:
    """Demand of each stock item in the month from ``as_of`` on, what to order for it, and forecasts of the ``months`` before.

    Demand is the quantity on supply lines of requests neither rejected nor cancelled. Each
    forecast uses earlier lines only: it lies between the item's own monthly mean and that of
    all items, closer to its own the more items differ from each other and the less one item
    varies from month to month. So a few requests for a rarely used item do not count for much.
    """
    first = F.lit(as_of)
    targets = F.transform(F.sequence(F.lit(-months), F.lit(0)), lambda k: F.add_months(first, k))
    items = t.stock_items.select(F.col("id").alias("stock_item_id"), "quantity", "min_quantity")
    counted = t.user_requests.filter(~F.col("status").isin("rejected", "cancelled")).select(F.col("id").alias("request_id"))
    demand = (t.user_request_items.filter((F.col("item_type") == "supply") & F.col("stock_item_id").isNotNull())
              .select("id", "request_id", "stock_item_id", F.trunc("created_at", "month").alias("month"), F.col("quantity").alias("asked"))
              .filter(F.col("month") < first).dropDuplicates(["id"]).join(counted, "request_id", "left_semi")
              .groupBy("stock_item_id", "month").agg(F.sum("asked").alias("asked")))
    # Each month's demand counts towards its own row and all forecasts after it.
    rows = demand.select("stock_item_id", "month", "asked", F.explode(targets).alias("target")).filter("month <= target")
    past = F.col("month") < F.col("target")
    history = rows.groupBy("stock_item_id", "target").agg(
        F.sum(F.when(~past, F.col("asked"))).alias("actual"), F.coalesce(F.sum(F.when(past, F.col("asked"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(past, F.col("asked").cast("double") * F.col("asked"))), F.lit(0.0)).alias("squares"))
    start = demand.agg(F.min("month").alias("start"))
    grid = (items.withColumn("target", F.explode(targets)).join(history, ["stock_item_id", "target"], "left").join(F.broadcast(start))  # one row
            .withColumn("n", F.greatest(F.months_between("target", F.coalesce("start", "target")), F.lit(0.0)))
            .fillna(0, ["actual", "total", "squares"]).withColumn("own", F.coalesce(F.try_divide("total", "n"), F.lit(0.0))))
    # One row per forecast month.
    spread = grid.groupBy("target").agg(
        F.avg("own").alias("all_items"), F.var_pop("own").alias("between"),
        F.coalesce(F.avg(F.try_divide(F.col("squares") - F.col("total") * F.col("own"), F.col("n") - 1)), F.lit(0.0)).alias("within"))
    noise = F.coalesce(F.try_divide("within", "n"), F.lit(0.0))
    real = F.greatest(F.col("between") - noise, F.lit(0.0))
    trust = F.coalesce(F.try_divide(real, real + noise), F.lit(1.0))
    forecast = grid.join(F.broadcast(spread), "target").withColumn(
        "forecast", F.greatest(trust * F.col("own") + (1 - trust) * F.col("all_items"), F.lit(0.0)))
    last = F.col("target") == first
    return forecast.select(
        "stock_item_id", F.col("target").alias("month"), F.when(~last, F.col("actual")).cast("long").alias("actual"), "forecast",
        F.when(last, F.greatest(F.ceil(F.col("forecast") + F.col("min_quantity") - F.col("quantity")), F.lit(0))).cast("long").alias("to_order"))
