"""Restocks, draws and their replay, units added and removed, deletions."""
from stockyard.operators import stock
from tests.helpers import command, rows_by, tables


def test_replay_floors_draws_but_not_restocks(spark):
    # Opening 5; draw 8, restock 4, draw 1 gives balances 0, 4, 3.
    t = tables(
        spark,
        stock_items=[{"id": 1, "code": "ST001", "name": "Gloves", "quantity": 5},
                     {"id": 2, "code": "ST002", "name": "Tape", "quantity": -3}],
        user_request_items=[{"id": 10, "request_id": 100, "item_type": "supply", "stock_item_id": 1, "quantity": 8},
                            {"id": 11, "request_id": 101, "item_type": "supply", "stock_item_id": 1, "quantity": 1},
                            {"id": 12, "request_id": 102, "item_type": "supply", "stock_item_id": 2, "quantity": 1}],
        command_log=[
            command("a", 1, "2024-01-01 10:00", "fulfill", 100,
                    {"fulfillments": [{"item_id": 10, "fulfilled_quantity": 8}]}),
            command("b", 2, "2024-01-02 10:00", "add_stock", None, {"stock_item_id": 1, "quantity": 4}),
            command("c", 3, "2024-01-03 10:00", "fulfill", 101,
                    {"fulfillments": [{"item_id": 11, "fulfilled_quantity": 1}]}),
            command("c", 3, "2024-01-03 10:00", "fulfill", 101,
                    {"fulfillments": [{"item_id": 11, "fulfilled_quantity": 1}]}),
            # a negative opening balance restocked with a negative correction, then drawn
            command("d", 4, "2024-01-04 10:00", "add_stock", None, {"stock_item_id": 2, "quantity": -2}),
            command("e", 5, "2024-01-05 10:00", "fulfill", 102,
                    {"fulfillments": [{"item_id": 12, "fulfilled_quantity": 1}]}),
            command("f", 6, "2024-01-06 10:00", "add_stock", None, {"stock_item_id": 2, "quantity": 7}),
        ])
    out = {(r.command_id, r.stock_item_id): r for r in stock.stock_balance_replay(t).collect()}
    assert out[("a", 1)].balance == 0
    assert out[("b", 1)].balance == 4
    assert out[("c", 1)].balance == 3
    assert out[("d", 2)].balance == -5
    assert out[("e", 2)].balance == 0
    assert out[("f", 2)].balance == 7
    assert len(out) == 6


def test_add_stock_sums_integer_quantities_without_floor(spark):
    t = tables(
        spark,
        stock_items=[{"id": 1, "code": "ST001", "name": "Gloves", "quantity": 2}],
        command_log=[command("a", 1, "2024-01-01 10:00", "add_stock", None, {"stock_item_id": 1, "quantity": -5}),
                     command("b", 2, "2024-01-01 11:00", "add_stock", None, {"stock_item_id": "1", "quantity": 1}),
                     command("c", 3, "2024-01-01 12:00", "add_stock", None, {"stock_item_id": 1, "quantity": "7"}),
                     command("d", 4, "2024-01-01 13:00", "add_stock", None, {"stock_item_id": 9, "quantity": 1}),
                     # made up for the test: a payload cut off in transit
                     command("e", 5, "2024-01-01 14:00", "add_stock", None, raw='{"stock_item_id":1,"quan')])
    result = stock.add_stock(t)
    [row] = result.report.collect()
    assert (row.stock_item_id, row.commands, row.added, row.quantity) == (1, 2, -4, -2)
    assert sorted(r.command_id for r in result.rejects.collect()) == ["c", "d"]
    assert result.appends["stock_additions"].count() == 2


def test_add_units_numbers_after_highest_unit(spark):
    t = tables(
        spark,
        equipment=[{"id": 1, "code": "EQ1", "name": "Pump", "quantity": 2, "available_quantity": 1},
                   {"id": 2, "code": "EQ2", "name": "Drill", "quantity": 0, "available_quantity": 0}],
        equipment_units=[{"id": 11, "equipment_id": 1, "unit_no": 4, "status": "available"},
                         {"id": 12, "equipment_id": 1, "unit_no": 4, "status": "booked"}],
        command_log=[command("b", 2, "2024-01-02 10:00", "add_unit", None, {"equipment_id": 1, "unit_code": "X"}),
                     command("a", 1, "2024-01-02 10:00", "add_unit", None, {"equipment_id": 1}),
                     command("c", 3, "2023-12-01 10:00", "add_unit", None, {"equipment_id": 2}),
                     command("d", 4, "2024-01-03 10:00", "add_unit", None, {"equipment_id": 7})])
    result = stock.add_units(t)
    rep = rows_by(result.report, "command_id")
    assert rep["a"]["unit_no"] == 5 and rep["b"]["unit_no"] == 6 and rep["c"]["unit_no"] == 1
    assert rep["b"]["unit_code"] == "X" and rep["a"]["unit_code"] is None
    assert rep["d"]["accepted"] is False and rep["d"]["reason"] == "unknown_equipment"
    eq = rows_by(result.tables["equipment"], "id")
    assert (eq[1]["quantity"], eq[1]["available_quantity"]) == (4, 3)
    assert (eq[2]["quantity"], eq[2]["available_quantity"]) == (1, 1)


def test_remove_units_floors_counters(spark):
    t = tables(
        spark,
        equipment=[{"id": 1, "code": "EQ1", "name": "Pump", "quantity": 1, "available_quantity": 0}],
        equipment_units=[{"id": 11, "equipment_id": 1, "unit_no": 1, "status": "available"},
                         {"id": 12, "equipment_id": 1, "unit_no": 2, "status": "booked"}],
        command_log=[command("a", 1, "2024-01-02 10:00", "remove_unit", None, {"unit_id": 11}),
                     command("b", 2, "2024-01-02 11:00", "remove_unit", None, {"unit_id": 11}),
                     command("c", 3, "2024-01-02 12:00", "remove_unit", None, {"unit_id": 12}),
                     command("d", 4, "2024-01-02 13:00", "remove_unit", None, {"unit_id": 99})])
    result = stock.remove_units(t)
    [row] = result.report.collect()
    assert (row.removed, row.removed_available, row.quantity, row.available_quantity) == (2, 1, 0, 0)
    assert result.tables["equipment_units"].count() == 0


def test_delete_stock_items_outcomes(spark):
    t = tables(spark,
               stock_items=[{"id": 1, "code": "ST1", "name": "a"}, {"id": 2, "code": "ST2", "name": "b"}],
               user_request_items=[{"id": 5, "request_id": 1, "item_type": "supply", "stock_item_id": 2}])
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "id long")
    result = stock.delete_stock_items(t, ids)
    assert {r.id: r.outcome for r in result.report.collect()} == {1: "deleted", 2: "refused", 3: "missing"}
    assert [r.id for r in result.tables["stock_items"].collect()] == [2]


def test_delete_users_blocks_referenced_and_cascades(spark):
    t = tables(spark,
               users=[{"id": 1, "email": "a@x", "name": "A", "role": "user"},
                      {"id": 2, "email": "b@x", "name": "B", "role": "user"}],
               bookings=[{"id": 7, "user_id": 1, "quantity": 1, "status": "pending", "approved_by": None},
                         {"id": 8, "user_id": 3, "quantity": 1, "status": "approved", "approved_by": 2}],
               user_requests=[{"id": 20, "user_id": 1, "type": "equipment", "purpose": "p", "status": "pending"}],
               user_request_items=[{"id": 30, "request_id": 20, "item_type": "equipment"}])
    ids = spark.createDataFrame([(1,), (2,), (4,)], "id long")
    result = stock.delete_users(t, ids)
    rep = rows_by(result.report, "id")
    assert rep[1]["outcome"] == "deleted" and rep[1]["bookings_removed"] == 1 and rep[1]["requests_removed"] == 1
    assert rep[2]["outcome"] == "blocked" and rep[4]["outcome"] == "missing"
    assert result.tables["user_request_items"].count() == 0


def test_delete_equipment_detaches_history(spark):
    t = tables(spark,
               equipment=[{"id": 1, "code": "E1", "name": "Pump"}],
               equipment_units=[{"id": 5, "equipment_id": 1, "unit_no": 1, "status": "available"}],
               bookings=[{"id": 7, "equipment_id": 1, "user_id": 1, "status": "completed"}],
               user_request_items=[{"id": 30, "request_id": 20, "item_type": "equipment", "equipment_id": 1},
                                   {"id": 30, "request_id": 20, "item_type": "equipment", "equipment_id": 1}])
    result = stock.delete_equipment(t, spark.createDataFrame([(1,), (2,)], "id long"))
    rep = rows_by(result.report, "id")
    assert rep[1] == {"id": 1, "outcome": "deleted", "units_deleted": 1, "bookings_detached": 1,
                      "maintenance_detached": 0, "lines_detached": 2}
    assert rep[2]["outcome"] == "missing"
    assert all(r.equipment_id is None for r in result.tables["user_request_items"].collect())


def test_lines_without_a_model_are_not_gathered_when_equipment_is_deleted(spark, capsys):
    t = tables(spark,
               equipment=[{"id": 1, "code": "E1", "name": "Pump"}],
               user_request_items=[{"id": 30, "request_id": 20, "item_type": "equipment", "equipment_id": 1},
                                   {"id": 31, "request_id": 20, "item_type": "equipment", "equipment_id": 2},
                                   {"id": 32, "request_id": 20, "item_type": "supply", "stock_item_id": 4}])
    lines = stock.delete_equipment(t, spark.createDataFrame([(1,)], "id long")).tables["user_request_items"]
    assert {r.id: r.equipment_id for r in lines.collect()} == {30: None, 31: 2, 32: None}
    lines.explain("simple")
    plan = capsys.readouterr().out
    assert "Union" in plan and "isnotnull(equipment_id" in plan
