"""Unit allocation, routine service, demand forecasts, merged accounts and stock deliveries on hand-built rows."""
import datetime as dt
import json
import random
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from stockyard.operators import enrich, people, planning, reports, tablejobs
from stockyard.plans import jobs
from stockyard.plans.reports import stock_demand_forecast
from stockyard.sources.ingest import import_stock_items
from stockyard.sources.tables import Tables
from tests.helpers import ntz, rows_by, tables, ts

D = dt.date


@pytest.mark.parametrize("seed", [1, 2])
def test_units_are_handed_out_once_and_none_stays_free_while_missed(spark, seed):
    rng = random.Random(seed)
    model = lambda: 1 if rng.random() < 0.8 else rng.randint(2, 6)     # one model on most lines
    requests = [{"id": 9000 * i, "status": rng.choice(["approved", "approved", "pending"]), "start_date": rng.choice([None, D(2025, 1, rng.randint(1, 9))])} for i in range(80)]
    lines = [{"id": i, "request_id": 9000 * rng.randrange(80), "item_type": "equipment", "equipment_id": model(), "quantity": rng.choice([0, 1, 2, 5, 4000])} for i in range(200)]
    units = [{"id": 5000 - i, "equipment_id": model(), "unit_no": rng.randint(1, 3000), "status": rng.choice(["available", "booked"])} for i in range(900)]
    found = rows_by(planning.allocate_units(tables(spark, user_requests=requests, user_request_items=lines + lines[:20], equipment_units=units)), "line_id")

    start = {r["id"]: r["start_date"] for r in requests if r["status"] == "approved"}
    free = defaultdict(list)
    for u in sorted(units, key=lambda u: (u["unit_no"], u["id"])):
        if u["status"] == "available":
            free[u["equipment_id"]].append(u["id"])
    served = [x for x in lines if x["request_id"] in start and x["quantity"]]
    assert found.keys() == {x["id"] for x in served}
    for x in sorted(served, key=lambda x: (start[x["request_id"]] or D.max, x["request_id"], x["id"])):
        left = free[x["equipment_id"]]
        given, left[:] = left[:x["quantity"]], left[x["quantity"]:]
        assert (found[x["id"]]["unit_ids"], found[x["id"]]["missing"]) == (given, x["quantity"] - len(given))


def test_routine_service_is_planned_once(spark):
    models = [{"id": 1, "next_maintenance_date": D(2024, 12, 1), "maintenance_interval_days": 100},
              {"id": 2, "last_maintenance_date": D(2025, 1, 1), "maintenance_interval_days": 365},
              {"id": 3, "next_maintenance_date": D(2025, 6, 1), "maintenance_interval_days": 0},
              {"id": 4, "next_maintenance_date": D(2026, 1, 2)}, {"id": 5}]
    orders = [{"id": 1, "equipment_id": 1, "scheduled_date": D(2025, 4, 11), "type": "routine", "status": "cancelled"},
              {"id": 2, "equipment_id": 3, "scheduled_date": D(2025, 6, 1), "type": "repair", "status": "scheduled"}]
    t = tables(spark, equipment=models, maintenance_records=orders)
    result = planning.schedule_maintenance(t, D(2025, 1, 1))
    assert sorted(tuple(r) for r in result.report.collect()) == [
        (1, D(2025, 1, 1), True), (1, D(2025, 7, 20), False), (1, D(2025, 10, 28), False), (2, D(2026, 1, 1), False), (3, D(2025, 6, 1), False)]
    new = result.appends["maintenance_records"]
    assert {(r.type, r.status, r.unit_id) for r in new.collect()} == {("routine", "scheduled", None)}
    assert planning.schedule_maintenance(t.replace(maintenance_records=t.maintenance_records.union(new)), D(2025, 1, 1)).report.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_last_month_and_the_overall_mean(spark, data_root, dataset):
    rows = stock_demand_forecast(spark, f"{data_root}/{dataset}").toPandas()
    items = rows.stock_item_id.nunique()
    assert len(rows) == 13 * items and (rows.forecast >= 0).all() and rows[rows.actual.isna()].to_order.notna().sum() == items
    past = rows[rows.actual.notna()].sort_values(["stock_item_id", "month"])
    later = past[past.month > past.month.min()]
    before = past.groupby("stock_item_id").actual.shift()[later.index]
    error = ((later.forecast - later.actual) ** 2).sum()
    assert error <= 0.9 * ((before - later.actual) ** 2).sum()
    assert error <= 0.9 * ((later.actual.mean() - later.actual) ** 2).sum()    # stricter than the mean of earlier months


def test_forecasts_do_not_see_their_own_month(spark):
    def forecast(asked):
        lines = [{"id": i, "request_id": 1, "item_type": "supply", "stock_item_id": 1, "quantity": q, "created_at": ntz(when)} for i, (when, q) in enumerate(asked)]
        t = tables(spark, stock_items=[{"id": 1, "quantity": 3, "min_quantity": 2}, {"id": 2, "quantity": 9, "min_quantity": 2}],
                   user_requests=[{"id": 1, "status": "completed"}], user_request_items=lines + lines)
        return {(r.stock_item_id, r.month): r for r in planning.stock_demand_forecast(t, D(2025, 3, 1), 2).collect()}
    early = [("2024-12-03", 8), ("2025-01-31 23:59", 6)]
    first, second = forecast(early), forecast(early + [("2025-02-01", 50), ("2025-03-01", 70)])
    assert first[1, D(2025, 2, 1)].forecast == second[1, D(2025, 2, 1)].forecast > 0
    assert (second[1, D(2025, 2, 1)].actual, second[1, D(2025, 3, 1)].actual, second[2, D(2025, 1, 1)].actual) == (50, None, 0)
    assert second[1, D(2025, 3, 1)].to_order > first[1, D(2025, 3, 1)].to_order > 0 and second[2, D(2025, 1, 1)].to_order is None
    assert all(r.forecast == 0 for r in forecast([]).values())


def test_merged_accounts_leave_nothing_behind(spark):
    users = [{"id": 1, "email": "A@x.example ", "created_at": ts("2024-02-01")}, {"id": 2, "email": "a@X.example", "created_at": ts("2024-01-01")},
             {"id": 3, "email": " a@x.example", "created_at": ts("2024-01-01")}, {"id": 4, "email": " ", "created_at": ts("2024-01-01")},
             {"id": 5, "email": "", "created_at": ts("2024-01-02")}]
    t = tables(spark, users=users, user_requests=[{"id": 1, "user_id": 1, "approved_by": 3, "fulfilled_by": 1}, {"id": 2, "user_id": 4}],
               bookings=[{"id": 1, "user_id": 2, "approved_by": None}], maintenance_records=[{"id": 1, "technician_id": 3}],
               stock_additions=[{"id": 1, "added_by": 77}], booking_return_inspections=[{"id": 1, "returned_by": 1, "checked_by": 1}])
    result = people.merge_duplicate_users(t)
    assert sorted(tuple(r) for r in result.report.collect()) == [(1, 2, 4), (3, 2, 2)]
    after = t.replace(**result.tables)
    assert [tuple(r)[:1] + (r.user_id, r.approved_by, r.fulfilled_by) for r in after.user_requests.orderBy("id").collect()] == [(1, 2, 2, 2), (2, 4, None, None)]
    assert (after.maintenance_records.first().technician_id, after.stock_additions.first().added_by, after.booking_return_inspections.first().checked_by) == (2, 77, 2)
    assert {r.id for r in after.users.collect()} == {2, 4, 5} and people.merge_duplicate_users(after).report.count() == 0


def test_dossiers_hold_every_row_that_names_a_known_user(spark, data_root, tmp_path):
    path = f"{data_root}/odd"
    rows, t = jobs.user_dossiers(spark, path, str(tmp_path / "out")).collect(), Tables(spark, path)
    known = t.users.select("id").distinct()
    for name, table, column in [("requests", t.user_requests, "user_id"), ("bookings", t.bookings, "user_id"), ("work_orders", t.maintenance_records, "technician_id")]:
        assert sum(len(r[name]) for r in rows) == table.join(known.withColumnRenamed("id", column), column, "left_semi").count()
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert len(lines) == len(rows) and {len(x["requests"]) for x in lines} == {len(r.requests) for r in rows}


def test_damaged_and_doubled_stock_records_are_set_aside(spark):
    record = lambda **more: json.dumps({"name": " Tape ", "code": "ST001", "quantity": 5, "is_active": False, **more})
    texts = [record()[:20], record(), record(name="Other"), record(code="st001 "), "[1]", None, record(code=None), "{}"]
    result = import_stock_items(spark.createDataFrame(list(enumerate(texts)), "record_id long, text string"))
    found = rows_by(result.report, "record_id")
    assert [found[i]["reason"] for i in range(8)] == ["bad_json", None, "code_taken", None, "bad_json", "bad_json", None, None]
    assert (found[1]["name"], found[1]["quantity"], found[2]["name"], found[3]["code"]) == (" Tape ", 5, None, "st001 ")
    assert result.tables["stock_items"].count() == 4
    assert {r.record_id: r.text for r in result.rejects.collect()} == {i: texts[i] for i in (0, 2, 4, 5)}


def test_pick_lists_run_in_form_order(spark):
    entries = [("subcategory", "b", "x", 1, None, None), ("subcategory", None, "a", 1, None, None), ("subcategory", "a", "z", 1, None, None),
               ("brand", None, "late", 1, 2, None), ("brand", None, "soon", 1, 1, None), ("project", None, "old", 1, None, "active"),
               ("project", None, "new", 2, None, "active"), ("project", None, "done", 3, None, "completed"), ("warehouse", None, "b", 1, None, None), ("warehouse", None, "B", 1, None, None)]
    df = spark.createDataFrame(entries, "list string, category string, name string, created_at int, display_order int, status string")
    shown = lambda **k: {(r.list, r.position): r.name for r in reports.ordered_pick_lists(df, **k).collect()}
    assert shown() == {("subcategory", 1): "z", ("subcategory", 2): "x", ("subcategory", 3): "a", ("brand", 1): "soon", ("brand", 2): "late",
                       ("project", 1): "new", ("project", 2): "old", ("warehouse", 1): "B", ("warehouse", 2): "b"}
    assert shown(project_status="all")["project", 1] == "done" == shown(project_status=None)["project", 1]


def test_units_show_the_bookings_of_their_model(spark):
    booked = [{"id": i, "equipment_id": m, "status": s} for i, (m, s) in enumerate([(1, "completed"), (1, "active"), (1, "pending"), (2, "cancelled")])]
    t = tables(spark, equipment=[{"id": 1, "name": "Drill"}, {"id": 2, "name": "Saw"}], bookings=booked,
               equipment_units=[{"id": 11, "equipment_id": 1}, {"id": 12, "equipment_id": 1}, {"id": 21, "equipment_id": 2}])
    counts = [c for c in enrich.units_with_booking_count(t).columns if "count" in c]
    assert {r.unit_id if "unit_id" in r else r.id: r[counts[0]] for r in enrich.units_with_booking_count(t).collect()} == {11: 2, 12: 2, 21: 0}


def test_rows_inserted_at_the_same_moment_get_ids_of_their_own(spark):
    rows = spark.createDataFrame([("a@x.example", "a", ts("2025-01-01")), ("b@x.example", "b", ts("2025-01-01")), ("c@x.example", "c", ts("2025-01-02"))],
                                 "email string, name string, first_seen timestamp")
    result = tablejobs.insert_rows(tables(spark, users=[{"id": 1, "email": "c@x.example"}]), "users", rows, "first_seen", ts("2025-02-01"))
    new = result.appends["users"].collect()
    assert {r.email for r in new} == {"a@x.example", "b@x.example"} and len({r.id for r in new}) == 2
    assert [(r.email, r.reason) for r in result.rejects.collect()] == [("c@x.example", "exists")]


def test_a_mistyped_folder_is_not_an_empty_database(spark, tmp_path):
    with pytest.raises(AnalysisException):
        tablejobs.load_domain_tables(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_units_list_the_bookings_they_went_out_on(spark):
    lines = [{"id": 1, "request_id": 5, "booking_id": 7, "unit_ids": [11, 11, 99]}, {"id": 2, "request_id": 5, "unit_ids": [11]}]
    checks = [{"id": 1, "booking_id": 7, "status": "issue_found", "created_at": ts("2025-01-02")}, {"id": 2, "booking_id": 7, "status": "completed", "created_at": ts("2025-01-02")}]
    t = tables(spark, user_request_items=lines + lines[:1], bookings=[{"id": 7, "user_id": 3, "status": "completed"}], booking_return_inspections=checks,
               equipment_units=[{"id": 11, "unit_code": "U-1"}])
    [row] = enrich.unit_booking_history(t).collect()
    assert (row.unit_id, row.line_id, row.unit_code, row.booking_id, row.user_id, row.inspection_status) == (11, 1, "U-1", 7, 3, "completed")
