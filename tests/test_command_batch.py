"""A mixed batch of commands applied to all tables."""
import tempfile

from stockyard.operators.workflow import apply_command_batch, read_snapshot
from tests.helpers import command, ntz, tables


def test_request_lifecycle_in_one_batch(spark):
    t = tables(
        spark,
        users=[{"id": 1, "email": "a@x", "name": "A", "role": "user"}],
        equipment=[{"id": 9, "code": "E9", "name": "Lift", "quantity": 2, "available_quantity": 2, "status": "available"}],
        equipment_units=[{"id": 91, "equipment_id": 9, "unit_no": 1, "status": "available"},
                         {"id": 92, "equipment_id": 9, "unit_no": 2, "status": "available"}],
        stock_items=[{"id": 5, "code": "ST005", "name": "Tape", "quantity": 3}],
        user_requests=[{"id": 100, "user_id": 1, "type": "equipment", "purpose": "site", "status": "pending",
                        "created_at": ntz("2024-01-01 00:00")}],
        user_request_items=[{"id": 500, "request_id": 100, "item_type": "equipment", "equipment_id": 9, "quantity": 1}],
        command_log=[
            command("a", 1, "2024-01-02 09:00", "approve_request", 100, {"approved_by": 1}),
            command("b", 2, "2024-01-02 10:00", "fulfill", 100, {"fulfilled_by": 1, "fulfillments": [
                {"item_id": 500, "unit_ids": [91], "fulfilled_quantity": 1}], "manifest": {"to": "Site"}}),
            command("c", 3, "2024-01-02 11:00", "receive", 100, {}),
            command("d", 4, "2024-01-20 11:00", "start_return", 100, {"return_notes": {"note": "ok"}}),
            command("e", 5, "2024-01-21 11:00", "return", 100, {}),
            command("f", 6, "2024-01-22 11:00", "complete", 100, {"results": [
                {"unit_id": 91, "equipment_id": 9, "condition": "damaged"}]}),
            command("g", 7, "2024-01-03 11:00", "add_stock", None, {"stock_item_id": 5, "quantity": 4}),
            command("h", 8, "2024-01-04 11:00", "create_booking", None, {"user_id": "1", "equipment_id": 9, "quantity": 1}),
            command("h", 8, "2024-01-04 11:00", "create_booking", None, {"user_id": "1", "equipment_id": 9, "quantity": 1}),
            command("i", 9, "2024-01-05 11:00", "ping", None, {}),
        ])
    out = tempfile.mkdtemp(prefix="stockyard-batch-test-")
    summary = {r.action: r.commands for r in apply_command_batch(spark, t, t.command_log, out, 7).collect()}
    assert summary["create_booking"] == 1 and summary["complete"] == 1
    assert "cancel_request" not in summary
    snap = read_snapshot(spark, f"{out}/batch_id=7")
    [req] = snap.user_requests.collect()
    assert req.status == "completed" and req.manifest_to == "Site" and req.manifest_seq_no == 1
    units = {r.id: r.status for r in snap.equipment_units.collect()}
    assert units == {91: "maintenance", 92: "available"}
    bookings = snap.bookings.collect()
    assert sorted(b.status for b in bookings) == ["completed", "pending"]
    assert snap.stock_items.collect()[0].quantity == 7
    assert snap.maintenance_records.count() == 1
    [eq] = snap.equipment.collect()
    assert eq.available_quantity == 1


def test_pick_lists_are_kept_and_refused_commands_recorded(spark):
    upsert = lambda cid, seq, name: command(cid, seq, "2024-01-02 09:00", "upsert_name", None, {"list": "brand", "name": name})
    first = tables(spark, command_log=[
        upsert("a", 1, "Acme"), command("b", 2, "2024-01-02 09:00", "add_stock", None, {"stock_item_id": 99, "quantity": 1}),
        command("c", 3, "2024-01-02 09:00", "cancel_request", 77, {}), command("d", 4, "2024-01-02 09:00", "ping", None, {})])
    out = tempfile.mkdtemp(prefix="stockyard-batch-test-")
    apply_command_batch(spark, first, first.command_log, out, 0)
    refused = {r.command_id for r in spark.read.parquet(f"{out}/batch_id=0/rejects.parquet").select("command_id").collect()}
    assert refused == {"b", "c", "d"}
    second = tables(spark, command_log=[upsert("e", 5, "Acme"), upsert("f", 6, "Bolt")])
    apply_command_batch(spark, read_snapshot(spark, f"{out}/batch_id=0"), second.command_log, out, 1)
    kept = read_snapshot(spark, f"{out}/batch_id=1").pick_lists.collect()
    assert {(r.list, r.name, r.first_command_id) for r in kept} == {("brand", "Acme", "a"), ("brand", "Bolt", "f")}
