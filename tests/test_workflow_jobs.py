"""Booking and request workflow jobs on hand-built rows."""
from stockyard.operators import bookings, requests
from tests.helpers import command, ntz, rows_by, tables, ts


def test_create_bookings_refused_request_consumes_nothing(spark):
    # 5 available; requests for 4, 3 and 1 are admitted, refused, admitted.
    t = tables(
        spark,
        users=[{"id": 1, "email": "a@x", "name": "A", "role": "user"},
               {"id": 2, "email": "b@x", "name": "B", "role": "user"}],
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "available_quantity": 5, "quantity": 5}],
        command_log=[
            command("c1", 1, "2024-01-01 10:00", "create_booking", None, {"user_id": "1", "equipment_id": 9, "quantity": 4}),
            command("c2", 2, "2024-01-01 11:00", "create_booking", None, {"user_id": None, "user_email": "b@x",
                                                                         "equipment_id": 9, "quantity": 3}),
            command("c3", 3, "2024-01-01 12:00", "create_booking", None, {"user_id": 1, "equipment_id": 9, "quantity": 1}),
            command("c4", 4, "2024-01-01 13:00", "create_booking", None, {"user_id": None, "user_email": "B@X",
                                                                         "equipment_id": 9, "quantity": 1}),
            command("c5", 5, "2024-01-01 14:00", "create_booking", None, {"user_id": "1", "equipment_id": 8, "quantity": 1}),
        ])
    result = bookings.create_bookings(t)
    rep = rows_by(result.report, "command_id")
    assert [rep[c]["accepted"] for c in ["c1", "c2", "c3"]] == [True, False, True]
    assert [rep[c]["remaining_after"] for c in ["c1", "c2", "c3"]] == [1, 1, 0]
    assert rep["c2"]["reason"] == "insufficient" and rep["c2"]["user_id"] == 2
    assert rep["c4"]["reason"] == "unknown_user" and rep["c4"]["remaining_after"] is None
    assert rep["c5"]["reason"] == "unknown_equipment"
    assert result.tables["equipment"].collect()[0].available_quantity == 0
    assert result.appends["bookings"].count() == 2


def test_decide_bookings_cancel_needs_pending(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "available_quantity": 0, "quantity": 5}],
        bookings=[{"id": 1, "equipment_id": 9, "user_id": 5, "quantity": 2, "status": "pending"},
                  {"id": 2, "equipment_id": 9, "user_id": 5, "quantity": 1, "status": "pending"}],
        command_log=[
            command("a", 1, "2024-01-01 10:00", "approve_booking", None, {"booking_id": 1, "approved_by": "admin"}),
            command("b", 2, "2024-01-01 11:00", "cancel_booking", None, {"booking_id": 1}),
            command("c", 3, "2024-01-01 12:00", "cancel_booking", None, {"booking_id": 2}),
            command("d", 4, "2024-01-01 13:00", "reject_booking", None, {"booking_id": 2, "reason": "late"}),
            command("e", 5, "2024-01-01 14:00", "approve_booking", None, {"booking_id": 3, "approved_by": "7"}),
        ])
    result = bookings.decide_bookings(t)
    rep = rows_by(result.report, "command_id")
    assert rep["a"]["outcome"] == "applied" and rep["a"]["approved_by"] is None
    assert rep["b"]["outcome"] == "refused" and rep["b"]["status_after"] == "approved"
    assert rep["c"]["outcome"] == "applied" and rep["c"]["status_after"] == "cancelled"
    assert rep["d"]["outcome"] == "applied" and rep["d"]["status_after"] == "rejected"
    assert rep["e"]["outcome"] == "unknown_booking"
    # booking 2's cancel and reject each give its one unit back
    assert result.tables["equipment"].collect()[0].available_quantity == 2


def test_inspect_returns_keeps_notes_and_sees_earlier_changes(spark):
    t = tables(
        spark,
        bookings=[{"id": 1, "user_id": 5, "status": "returning"}],
        booking_return_inspections=[
            {"id": 10, "booking_id": 1, "status": "pending", "notes": "old", "created_at": ts("2024-01-01 00:00")},
            {"id": 11, "booking_id": 1, "status": "pending", "notes": "newer", "created_at": ts("2024-01-02 00:00")}],
        command_log=[
            command("a", 1, "2024-01-03 10:00", "inspect_return", None, {"booking_id": 1, "status": "issue_found",
                                                                        "notes": "scratch", "checked_by": 4}),
            command("b", 2, "2024-01-03 11:00", "inspect_return", None, {"booking_id": 1, "status": "completed"}),
            command("c", 3, "2024-01-03 12:00", "inspect_return", None, {"booking_id": 1, "status": "lost"}),
            command("d", 4, "2024-01-03 13:00", "inspect_return", None, {"booking_id": 2, "status": "completed"}),
        ])
    result = bookings.inspect_returns(t)
    rep = rows_by(result.report, "command_id")
    assert rep["a"]["inspection_id"] == 11 and rep["a"]["notes"] == "scratch"
    assert rep["b"]["notes"] == "scratch" and rep["b"]["checked_by"] == 4 and rep["b"]["status"] == "completed"
    assert rep["c"]["reason"] == "bad_status" and rep["d"]["reason"] == "no_inspection"
    assert result.tables["bookings"].collect()[0].status == "completed"


def _request(rid, status="in_use", **extra):
    row = {"id": rid, "user_id": 1, "type": "equipment", "purpose": "p", "status": status,
           "created_at": ntz("2024-01-01 00:00")}
    row.update(extra)
    return row


def test_cancel_requests_guards_and_frees_units(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "available_quantity": 0, "quantity": 2}],
        equipment_units=[{"id": 1, "equipment_id": 9, "unit_no": 1, "status": "reserved"},
                         {"id": 2, "equipment_id": 9, "unit_no": 2, "status": "reserved"}],
        user_requests=[_request(100, backload_doc_no=""), _request(101, backload_doc_no="EQ.BL/2024-0001"),
                       _request(102, status="completed")],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": [1, 1, 2, 77]},
                            {"id": 6, "request_id": 101, "item_type": "equipment", "unit_ids": [2]}],
        command_log=[command("a", 1, "2024-02-01 10:00", "cancel_request", 100, {}),
                     command("b", 2, "2024-02-01 11:00", "cancel_request", 100, {}),
                     command("c", 3, "2024-02-01 12:00", "cancel_request", 101, {}),
                     command("d", 4, "2024-02-01 13:00", "cancel_request", 102, {}),
                     command("e", 5, "2024-02-01 14:00", "cancel_request", 999, {})])
    result = requests.cancel_requests(t)
    rep = rows_by(result.report, "command_id")
    assert {k: v["outcome"] for k, v in rep.items()} == {
        "a": "cancelled", "b": "refused", "c": "refused", "d": "refused", "e": "unknown_request"}
    assert rep["a"]["units_freed"] == 2 and rep["b"]["units_freed"] == 0
    assert {r.status for r in result.tables["equipment_units"].collect()} == {"available"}
    assert result.tables["equipment"].collect()[0].available_quantity == 2


def test_backload_numbers_restart_each_year_and_never_truncate(spark):
    t = tables(
        spark,
        user_requests=[_request(1, backload_doc_no="EQ.BL/2024-0041"),
                       _request(2, backload_doc_no="EQ.BL/2025-9999"),
                       _request(3, backload_doc_no=""), _request(4), _request(5),
                       _request(6, backload_doc_no="EQ.BL/2026-00x")],
        command_log=[command("a", 1, "2025-03-01 10:00", "record_backload", 3, {"backload": {}}),
                     command("b", 2, "2026-01-05 10:00", "record_backload", 4, {"backload": {}}),
                     command("c", 3, "2025-01-01 00:00", "record_backload", 5, {"backload": {}}),
                     command("d", 4, "2025-04-01 10:00", "record_backload", 1, {"backload": {}})])
    result = requests.assign_backload_numbers(t)
    rep = rows_by(result.report, "request_id")
    assert rep[5]["backload_doc_no"] == "EQ.BL/2025-10000"
    assert rep[3]["backload_doc_no"] == "EQ.BL/2025-10001"
    assert rep[4]["backload_doc_no"] == "EQ.BL/2026-0001"
    assert rep[1] == {"request_id": 1, "backload_doc_no": "EQ.BL/2024-0041", "assigned": False}
    # Running again on the output assigns nothing.
    again = requests.assign_backload_numbers(t.replace(user_requests=result.tables["user_requests"]))
    assert not any(r.assigned for r in again.report.collect())


def test_manifest_numbers_continue_one_sequence(spark):
    t = tables(spark,
               user_requests=[_request(1, manifest_seq_no=41), _request(2), _request(3)],
               command_log=[command("a", 1, "2024-12-31 23:00", "fulfill", 3, {}),
                            command("b", 2, "2025-01-02 08:00", "fulfill", 2, {}),
                            command("c", 3, "2025-01-03 08:00", "fulfill", 3, {}),
                            command("d", 4, "2025-01-03 09:00", "fulfill", 1, {})])
    rep = rows_by(requests.assign_manifest_numbers(t).report, "request_id")
    assert (rep[3]["manifest_seq_no"], rep[3]["manifest_doc_no"], rep[3]["manifest_ref"]) == (
        42, "EQ.2024-0042", "ON/042-31/12/2024")
    assert rep[2]["manifest_seq_no"] == 43 and rep[1]["assigned"] is False


def test_revision_clears_omitted_fields_but_backload_keeps_them(spark):
    t = tables(spark,
               user_requests=[_request(1, manifest_carrier="Old Co", manifest_rev_no=None, manifest_seq_no=None,
                                       backload_carrier="Old Co"),
                              _request(2, manifest_seq_no=7)],
               command_log=[command("a", 1, "2024-01-01 10:00", "revise_manifest", 1,
                                    {"manifest": {"to": "Site", "purpose": None}}),
                            command("b", 2, "2024-01-02 10:00", "revise_manifest", 1,
                                    {"manifest": {"truck": "TR-1", "purpose": "New"}}),
                            command("c", 3, "2024-01-02 11:00", "record_backload", 1,
                                    {"backload": {"to": "Yard", "carrier": None}})])
    rev = requests.revise_manifests(t).report.collect()[0]
    assert rev.manifest_carrier is None and rev.manifest_to is None and rev.manifest_truck == "TR-1"
    assert rev.purpose == "New" and rev.manifest_rev_no == 2 and rev.manifest_seq_no == 8
    bl = requests.record_backloads(t).report.collect()[0]
    assert bl.backload_carrier == "Old Co" and bl.backload_to == "Yard"


def test_complete_uses_first_result_per_unit(spark):
    # One unit reported good, then damaged in the same command: the first result decides.
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "available_quantity": 0, "quantity": 1}],
        equipment_units=[{"id": 1, "equipment_id": 9, "unit_no": 1, "status": "booked"}],
        bookings=[{"id": 50, "user_id": 1, "status": "active"}],
        user_requests=[_request(100, status="returning")],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": [1], "booking_id": 50}],
        command_log=[command("a", 1, "2024-02-01 10:00", "complete", 100, {"results": [
            {"unit_id": 1, "equipment_id": 9, "condition": "good"},
            {"unit_id": 1, "equipment_id": 9, "condition": "damaged", "note": "dent"}]})])
    result = requests.complete_requests(t)
    [row] = result.report.collect()
    assert (row.units_available, row.units_maintenance, row.repair_orders, row.has_damaged) == (1, 0, 1, True)
    assert result.tables["equipment_units"].collect()[0].status == "available"
    assert result.tables["bookings"].collect()[0].status == "completed"
    order = result.appends["maintenance_records"].collect()[0]
    assert (order.type, order.status, str(order.scheduled_date)) == ("repair", "scheduled", "2024-02-01")


def test_advance_requests_last_command_wins_per_field(spark):
    t = tables(spark, user_requests=[_request(1, status="pending", rejected_reason="x")],
               command_log=[command("b", 2, "2024-01-02 10:00", "reject_request", 1, {"reason": "budget"}),
                            command("a", 1, "2024-01-01 10:00", "approve_request", 1, {"approved_by": 5}),
                            command("c", 3, "2024-01-03 10:00", "start_return", 1, {"return_notes": {"n": 1}})])
    [row] = requests.advance_requests(t).report.collect()
    assert (row.status, row.approved_by, row.rejected_reason, row.commands) == ("pending_return", 5, "budget", 3)
    assert str(row.approved_at) == "2024-01-01 10:00:00"
    assert row.return_notes.replace(" ", "") == '{"n":1}'


def test_direct_manifest_resolves_units_models_and_unknown_ids(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "quantity": 1, "available_quantity": 1,
                    "dimensions": "2x1", "weight": "80kg"}],
        equipment_units=[{"id": 91, "equipment_id": 9, "unit_no": 4, "status": "available"}],
        user_requests=[_request(1, manifest_seq_no=10)],
        command_log=[command("a", 1, "2024-03-05 10:00", "direct_manifest", None, {
            "user_id": 7, "manifest": {"to": "Pier"},
            "items": [{"equipment_id": 9, "units": [{"unit_id": 91}, {"unit_id": 9}, {"unit_id": 9, "unit_code": "X"},
                                                     {"unit_id": 555}]}]})])
    result = requests.create_direct_manifests(t)
    rep = {r.unit_position: r for r in result.report.collect()}
    assert [rep[i].resolution for i in (1, 2, 3, 4)] == ["unit", "new_unit", "new_unit", "unknown"]
    assert rep[1].unit_id == 91 and rep[4].unit_id == 555 and rep[1].manifest_seq_no == 11
    assert rep[1].manifest_doc_no == "EQ.2024-0011"
    units = {r.id: r for r in result.tables["equipment_units"].collect()}
    assert units[91].status == "reserved"
    new = sorted((r.unit_no, r.unit_code, r.dimension, r.status) for r in units.values() if r.id != 91)
    assert new == [(5, "E9", "2x1", "reserved"), (6, "X", "2x1", "reserved")]
    [eq] = result.tables["equipment"].collect()
    assert (eq.quantity, eq.available_quantity) == (3, 0)
    [header] = result.appends["user_requests"].collect()
    assert (header.status, header.manifest_to, header.user_id) == ("waiting_pickup", "Pier", 7)
    [line] = result.appends["user_request_items"].collect()
    assert line.quantity == 4 and line.unit_ids[0] == 91 and line.unit_ids[3] == 555


def test_fulfil_equipment_last_applying_command_wins(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "quantity": 3, "available_quantity": 3}],
        equipment_units=[{"id": i, "equipment_id": 9, "unit_no": i, "status": "available"} for i in (1, 2, 3)],
        user_requests=[_request(100, status="approved")],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": None},
                            {"id": 6, "request_id": 100, "item_type": "supply", "unit_ids": None},
                            {"id": 7, "request_id": 200, "item_type": "equipment", "unit_ids": None}],
        command_log=[
            command("a", 1, "2024-01-01 10:00", "fulfill", 100, {"fulfilled_by": 4, "fulfillments": [
                {"item_id": 5, "unit_ids": [1, 2]}, {"item_id": 6, "unit_ids": [3]}, {"item_id": 7, "unit_ids": [3]}],
                "manifest": {"to": "A", "truck": "T1"}}),
            command("b", 2, "2024-01-02 10:00", "fulfill", 100, {"fulfilled_by": 5, "fulfillments": [
                {"item_id": 5, "unit_ids": [2, 2, 99]}, {"item_id": 5, "unit_ids": []}], "manifest": {"to": "B"}})])
    result = requests.fulfill_equipment(t)
    [row] = result.report.collect()
    assert (row.line_id, row.unit_ids, row.fulfilled_quantity) == (5, [2, 2, 99], 3)
    assert {r.id: r.status for r in result.tables["equipment_units"].collect()} == {
        1: "reserved", 2: "reserved", 3: "available"}
    assert result.tables["equipment"].collect()[0].available_quantity == 1
    [req] = result.tables["user_requests"].collect()
    assert (req.status, req.fulfilled_by, req.manifest_to, req.manifest_truck) == ("waiting_pickup", 5, "B", None)


def test_backload_location_moves_models_last_non_empty_wins(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "location": "Depot"},
                   {"id": 8, "code": "E8", "name": "Saw", "location": "Depot"}],
        user_requests=[_request(100), _request(101)],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "equipment_id": 9},
                            {"id": 6, "request_id": 101, "item_type": "equipment", "equipment_id": 9},
                            {"id": 7, "request_id": 101, "item_type": "equipment", "equipment_id": None}],
        command_log=[command("a", 1, "2024-01-01 10:00", "record_backload", 100, {"backload": {"location": "Yard"}}),
                     command("b", 2, "2024-01-02 10:00", "record_backload", 101, {"backload": {"location": "Site"}}),
                     command("c", 3, "2024-01-03 10:00", "record_backload", 100, {"backload": {"location": ""}})])
    result = requests.record_backloads(t)
    locations = {r.id: r.location for r in result.tables["equipment"].collect()}
    assert locations == {9: "Site", 8: "Depot"}
    rep = {r.request_id: r.backload_location for r in result.report.collect()}
    assert rep == {100: "", 101: "Site"}


def test_delete_requests_outcomes_units_and_lines(spark):
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "quantity": 3, "available_quantity": 0}],
        equipment_units=[{"id": i, "equipment_id": 9, "unit_no": i, "status": "reserved"} for i in (1, 2, 3)],
        user_requests=[_request(100), _request(101, backload_doc_no="EQ.BL/2024-0001"), _request(102, status="cancelled")],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": [1, 2]},
                            {"id": 5, "request_id": 100, "item_type": "equipment", "unit_ids": [1, 2]},
                            {"id": 6, "request_id": 101, "item_type": "equipment", "unit_ids": [3]},
                            {"id": 7, "request_id": 102, "item_type": "equipment", "unit_ids": [3]}],
        command_log=[command("a", 1, "2024-02-01 10:00", "delete_request", 100, {}),
                     command("b", 2, "2024-02-01 11:00", "delete_request", 100, {}),
                     command("c", 3, "2024-02-01 12:00", "delete_request", 101, {}),
                     command("d", 4, "2024-02-01 13:00", "delete_request", 102, {}),
                     command("e", 5, "2024-02-01 14:00", "delete_request", 999, {})])
    result = requests.delete_requests(t)
    rep = rows_by(result.report, "command_id")
    assert {k: v["outcome"] for k, v in rep.items()} == {
        "a": "deleted", "b": "unknown_request", "c": "refused", "d": "deleted", "e": "unknown_request"}
    assert (rep["a"]["units_freed"], rep["a"]["lines_removed"]) == (2, 2)
    assert (rep["d"]["units_freed"], rep["d"]["lines_removed"]) == (0, 1)
    assert sorted(r.id for r in result.tables["user_requests"].collect()) == [101]
    assert sorted(r.id for r in result.tables["user_request_items"].collect()) == [6]
    assert {r.id: r.status for r in result.tables["equipment_units"].collect()} == {
        1: "available", 2: "available", 3: "reserved"}
    assert result.tables["equipment"].collect()[0].available_quantity == 2


def test_progress_maintenance_frees_unit_and_model_without_recount(spark):
    import datetime as dt
    t = tables(
        spark,
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "status": "maintenance", "quantity": 1,
                    "available_quantity": 0}],
        equipment_units=[{"id": 1, "equipment_id": 9, "unit_no": 1, "status": "maintenance"}],
        maintenance_records=[{"id": 40, "equipment_id": 9, "unit_id": 1, "status": "scheduled", "notes": "old",
                              "cost": None, "scheduled_date": dt.date(2024, 1, 1)}],
        command_log=[command("a", 1, "2024-01-02 23:30", "complete_maintenance", None,
                             {"maintenance_id": 40, "notes": None, "cost": 12.5}),
                     command("b", 2, "2024-01-03 08:00", "start_maintenance", None, {"maintenance_id": 40}),
                     command("c", 3, "2024-01-03 09:00", "start_maintenance", None, {"maintenance_id": 41})])
    result = bookings.progress_maintenance(t)
    [row] = result.report.collect()
    assert (row.status, str(row.completed_date), row.notes, float(row.cost), row.commands) == (
        "in-progress", "2024-01-02", "old", 12.5, 2)
    assert result.tables["equipment_units"].collect()[0].status == "available"
    [eq] = result.tables["equipment"].collect()
    assert (eq.status, eq.available_quantity) == ("available", 0)
    assert [r.command_id for r in result.rejects.collect()] == ["c"]


def test_open_returns_appends_pending_inspections(spark):
    t = tables(spark,
               bookings=[{"id": 1, "user_id": 5, "status": "active"}, {"id": 2, "user_id": 5, "status": "active"}],
               command_log=[command("a", 1, "2024-01-03 10:00", "open_return", None, {"booking_id": 1, "returned_by": "5"}),
                            command("b", 2, "2024-01-03 11:00", "open_return", None,
                                    {"booking_id": 1, "notes": "strap torn", "returned_by": "x"}),
                            command("c", 3, "2024-01-03 12:00", "open_return", None, {"booking_id": 3})])
    result = bookings.open_returns(t)
    rep = rows_by(result.report, "command_id")
    assert (rep["a"]["notes"], rep["a"]["returned_by"], rep["a"]["status"]) == ("", 5, "pending")
    assert (rep["b"]["notes"], rep["b"]["returned_by"]) == ("strap torn", None)
    assert rep["c"]["accepted"] is False and rep["c"]["reason"] == "unknown_booking"
    assert result.appends["booking_return_inspections"].count() == 2
    assert {r.id: r.status for r in result.tables["bookings"].collect()} == {1: "returning", 2: "active"}
