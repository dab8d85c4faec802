"""Hand-built cases for the reports, and accuracy of the approximate ones."""
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stockyard.operators import enrich, reports, risk, tablejobs
from stockyard.sources.tables import Tables
from tests.helpers import ntz, rows_by, tables, ts


def test_latest_holding_request_skips_pending_and_rejected(spark):
    # A unit on an old completed, a newer cancelled and a newest rejected request.
    t = tables(
        spark,
        equipment=[{"id": 1, "code": "E1", "name": "Pump", "category": "Pumps"},
                   {"id": 2, "code": "E2", "name": "Idle", "category": "Pumps"}],
        equipment_units=[{"id": 10, "equipment_id": 1, "unit_no": 1, "status": "available"},
                         {"id": 11, "equipment_id": 1, "unit_no": 2, "status": "available"},
                         {"id": 12, "equipment_id": 5, "unit_no": 1, "status": "available"}],
        user_requests=[
            {"id": 100, "type": "equipment", "purpose": "p", "status": "completed", "created_at": ntz("2024-01-01 00:00")},
            {"id": 101, "type": "equipment", "purpose": "p", "status": "cancelled", "created_at": ntz("2024-02-01 00:00"),
             "backload_doc_no": ""},
            {"id": 102, "type": "equipment", "purpose": "p", "status": "rejected", "created_at": ntz("2024-03-01 00:00")}],
        user_request_items=[{"id": 1, "request_id": 100, "item_type": "equipment", "unit_ids": [10]},
                            {"id": 2, "request_id": 101, "item_type": "equipment", "unit_ids": [10, 10, 99]},
                            {"id": 3, "request_id": 102, "item_type": "equipment", "unit_ids": [10]},
                            {"id": 4, "request_id": 101, "item_type": "equipment", "unit_ids": []},
                            {"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": None}])
    rows = rows_by(enrich.inventory_status(t), "unit_id")
    assert set(rows) == {10, 11}
    assert rows[10]["request_id"] == 101 and rows[10]["backload_doc_no"] == "" and rows[10]["backload_qty"] == 3
    assert rows[11]["request_id"] is None and rows[11]["backload_qty"] is None


def test_unit_status_buckets_count_null_only_in_total(spark):
    t = tables(spark, equipment_units=[{"id": i, "equipment_id": 1, "unit_no": i, "status": s}
                                       for i, s in enumerate(["booked", "lost", None, "Available"])])
    [row] = reports.unit_status_buckets(t).collect()
    assert (row.total, row.in_use, row.others, row.available) == (4, 1, 2, 0)


@pytest.mark.parametrize("as_of,overdue", [("2024-05-10T12:00:00+00:00", 1), ("2024-05-10T00:00:00+00:00", 0)])
def test_due_today_is_overdue_after_midnight(spark, as_of, overdue):
    t = tables(spark, user_requests=[{"id": 1, "type": "equipment", "purpose": "p", "status": "in_use",
                                      "end_date": dt.date(2024, 5, 10), "created_at": ntz("2024-05-01 00:00")}])
    assert reports.request_kpis(t, as_of).collect()[0].overdue == overdue
    assert reports.overdue_requests(t, as_of).count() == overdue


def test_calendar_keeps_requests_whose_models_are_gone(spark):
    t = tables(spark,
               user_requests=[{"id": 1, "type": "equipment", "purpose": "p", "status": "in_use",
                               "start_date": dt.date(2024, 1, 1), "created_at": ntz("2024-01-01 00:00")}],
               user_request_items=[{"id": 5, "request_id": 1, "item_type": "equipment", "equipment_id": None}])
    [row] = reports.request_calendar(t).collect()
    assert row.equipment_names is None


def test_next_stock_code_is_numeric_and_never_cut(spark):
    t = tables(spark, stock_items=[{"id": i, "code": c, "name": "x"} for i, c in
                                   enumerate(["ST999", "st1000", "STX12", "ST-12"])])
    [row] = reports.next_stock_code(t).collect()
    assert (row.max_number, row.next_code) == (1000, "ST1001")
    [row] = reports.next_stock_code(tables(spark, stock_items=[{"id": 1, "code": "X", "name": "x"}])).collect()
    assert (row.max_number, row.next_code) == (None, "ST001")


def test_overdue_sweep_is_idempotent(spark):
    t = tables(spark, maintenance_records=[
        {"id": 1, "status": "scheduled", "scheduled_date": dt.date(2024, 5, 9)},
        {"id": 2, "status": "scheduled", "scheduled_date": dt.date(2024, 5, 10)},
        {"id": 3, "status": "Scheduled", "scheduled_date": dt.date(2020, 1, 1)}])
    first = tablejobs.flag_overdue_maintenance(t, "2024-05-10T08:00:00+00:00")
    assert {r.id: r.changed for r in first.report.collect()} == {1: True, 2: False, 3: False}
    again = tablejobs.flag_overdue_maintenance(t.replace(maintenance_records=first.tables["maintenance_records"]),
                                               "2024-05-10T08:00:00+00:00")
    assert not any(r.changed for r in again.report.collect())


def test_recount_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    once = reports.recounted_equipment(t)
    again = reports.recount_equipment(t.replace(equipment=once))
    drift = again.join(once.select(F.col("id").alias("equipment_id"), F.col("quantity").alias("q"),
                                   F.col("available_quantity").alias("a")), "equipment_id")
    assert drift.filter((F.col("quantity") != F.col("q")) | (F.col("available_quantity") != F.col("a"))).count() == 0


def test_distinct_borrower_estimate_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r.month: r.n for r in t.user_requests.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in reports.approx_distinct_borrowers_monthly(t).collect():
        assert abs(r.borrowers - exact[r.month]) <= 0.05 * exact[r.month]


def test_loan_quantiles_rank_within_one_percent(spark, sf001):
    t = Tables(spark, sf001)
    rows = (t.user_requests.filter((F.col("type") == "equipment") & F.col("start_date").isNotNull()
                                   & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
            .select(F.date_format("start_date", "yyyy-MM").alias("m"),
                    F.datediff("end_date", "start_date").alias("d")).collect())
    by_month = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.d)
    for r in reports.loan_duration_quantiles(t).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.requests == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= slack for k in ranks)


def test_damage_risk_beats_overall_rate_on_later_returns(spark, sf001):
    """Trained on the earlier 70% of completion results, scored on the rest by log loss."""
    t = Tables(spark, sf001)
    results = risk.inspection_results(t)
    cut = results.select(F.percentile_approx(F.unix_micros("ts"), 0.7)).collect()[0][0]
    train = results.filter(F.unix_micros("ts") <= cut)
    test = results.filter(F.unix_micros("ts") > cut)
    scores = risk.damage_risk(train, t.equipment_units)
    overall = train.select(F.avg((F.col("condition") == "damaged").cast("double"))).collect()[0][0]
    joined = test.join(scores, "unit_id").select((F.col("condition") == "damaged").alias("y"), "risk").collect()
    assert len(joined) > 50

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -math.log(p if y else 1 - p)

    model = sum(loss(r.risk, r.y) for r in joined) / len(joined)
    baseline = sum(loss(overall, r.y) for r in joined) / len(joined)
    assert model <= baseline * 1.02


def test_search_ignores_case_and_treats_wildcards(spark):
    t = tables(spark, equipment=[{"id": 1, "name": "Water Pump", "code": "P-1", "category": "Pumps", "status": "available"},
                                 {"id": 2, "name": "Drill", "code": "D_1", "category": "all", "status": "broken"},
                                 {"id": 3, "name": "ปั๊มน้ำ", "code": "DX1", "category": "Pumps", "status": "available"}],
               stock_items=[{"id": 1, "name": "Tape", "code": "ST001", "category": "all"},
                            {"id": 2, "name": "Glue", "code": "ST002", "category": "Misc"}])
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(reports.search_equipment(t, "PUMP")) == ids(reports.search_equipment(t, "pump")) == [1, 3]
    assert ids(reports.search_equipment(t, "d_1")) == [2, 3]
    assert ids(reports.search_equipment(t, "ปั๊ม")) == [3]
    assert ids(reports.search_equipment(t, None, "all", "available")) == [1, 3]
    assert ids(reports.search_equipment(t, "", "Pumps", "all")) == [1, 3]
    assert ids(reports.search_stock(t, None, "all")) == [1]
    assert ids(reports.search_stock(t, "st00%")) == [1, 2]


def test_overbooked_days_counts_holding_bookings_per_day(spark):
    t = tables(
        spark,
        equipment_units=[{"id": 1, "equipment_id": 9, "unit_no": 1, "status": "available"}],
        bookings=[{"id": 1, "equipment_id": 9, "user_id": 1, "quantity": 1, "status": "approved",
                   "start_date": ts("2024-01-01 10:00"), "end_date": ts("2024-01-03 09:00")},
                  {"id": 2, "equipment_id": 9, "user_id": 1, "quantity": 1, "status": "pending",
                   "start_date": ts("2024-01-03 08:00"), "end_date": ts("2024-01-04 08:00")},
                  {"id": 3, "equipment_id": 9, "user_id": 1, "quantity": 5, "status": "cancelled",
                   "start_date": ts("2024-01-01 08:00"), "end_date": ts("2024-01-09 08:00")},
                  {"id": 4, "equipment_id": 7, "user_id": 1, "quantity": 1, "status": "active",
                   "start_date": ts("2024-01-05 08:00"), "end_date": ts("2024-01-04 08:00")}])
    rows = [(str(r.day), r.booked_quantity, r.units, r.over_by) for r in reports.overbooked_days(t).collect()]
    assert rows == [("2024-01-03", 2, 1, 1)]


def test_units_on_several_open_requests_are_found_in_one_pass_over_the_lines(spark, capsys):
    t = tables(spark,
               equipment_units=[{"id": 5, "equipment_id": 1}, {"id": 6, "equipment_id": 1}],
               user_requests=[{"id": 20, "status": "in_use"}, {"id": 21, "status": "returning"},
                              {"id": 22, "status": "completed"}],
               user_request_items=[{"id": 30, "request_id": 21, "unit_ids": [5, 5, 7]},
                                   {"id": 31, "request_id": 20, "unit_ids": [5, 6, 7]},
                                   {"id": 32, "request_id": 20, "unit_ids": [6]},
                                   {"id": 33, "request_id": 22, "unit_ids": [6]}])
    shared = reports.unit_double_assignment(t)
    shared.explain("simple")
    assert capsys.readouterr().out.count("Generate explode") == 1
    assert [tuple(r) for r in shared.collect()] == [(5, 2, [20, 21])]
