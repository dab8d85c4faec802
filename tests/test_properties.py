"""Randomised checks: the parallel scans and folds equal a direct sequential fold.

Each example holds many independent keys, so one Spark run checks many cases.
Timestamps cluster within days and cross day boundaries, because the scans work
per (key, day) and stitch days together.
"""
import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockyard.operators import bookings, stock
from stockyard.operators.throttle import throttle_logins
from tests.helpers import tables

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def when(minutes):
    return BASE + dt.timedelta(minutes=minutes)


def cmd_row(cid, seq, minutes, action, payload, request_id=None):
    return {"command_id": cid, "seq": seq, "ts": when(minutes), "action": action, "request_id": request_id,
            "payload": json.dumps(payload)}


events_strategy = st.lists(
    st.tuples(st.integers(0, 7), st.sampled_from(["restock", "draw"]), st.integers(-5, 12),
              st.integers(0, 4 * 1440), st.integers(0, 3)),
    min_size=5, max_size=80)


@SETTINGS
@given(events_strategy, st.lists(st.integers(-10, 20), min_size=8, max_size=8))
def test_stock_replay_equals_sequential_fold(spark, events, openings):
    items = [{"id": i, "code": f"ST{i}", "name": "x", "quantity": q} for i, q in enumerate(openings)]
    lines, commands, expected_order = [], [], []
    for n, (item, kind, qty, minute, jitter) in enumerate(events):
        cid = f"c{n}"
        minute = minute - minute % 5 if jitter == 0 else minute  # create ties on ts
        if kind == "restock":
            commands.append(cmd_row(cid, n, minute, "add_stock", {"stock_item_id": item, "quantity": qty}))
        else:
            qty = abs(qty) + 1
            lines.append({"id": 1000 + n, "request_id": 5000 + n, "item_type": "supply", "stock_item_id": item,
                          "quantity": qty})
            commands.append(cmd_row(cid, n, minute, "fulfill",
                                    {"fulfillments": [{"item_id": 1000 + n, "fulfilled_quantity": qty}]}, 5000 + n))
        expected_order.append((when(minute), n, cid, item, kind, qty))
    t = tables(spark, stock_items=items, user_request_items=lines, command_log=commands)
    got = {r.command_id: r.balance for r in stock.stock_balance_replay(t).collect()}
    balance = {i["id"]: i["quantity"] for i in items}
    want = {}
    for _, _, cid, item, kind, qty in sorted(expected_order):
        balance[item] = balance[item] + qty if kind == "restock" else max(0, balance[item] - qty)
        want[cid] = balance[item]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 6), st.integers(0, 3 * 1440)), min_size=3, max_size=60),
       st.lists(st.integers(0, 9), min_size=6, max_size=6))
def test_booking_admission_equals_sequential_fold(spark, requests, available):
    eq = [{"id": i, "code": f"E{i}", "name": "x", "available_quantity": a, "quantity": a} for i, a in enumerate(available)]
    users = [{"id": 1, "email": "a@x", "name": "A", "role": "user"}]
    cmds = [cmd_row(f"c{n}", n, minute, "create_booking", {"user_id": "1", "equipment_id": model, "quantity": q})
            for n, (model, q, minute) in enumerate(requests)]
    t = tables(spark, equipment=eq, users=users, command_log=cmds)
    got = {r.command_id: (r.accepted, r.remaining_after) for r in bookings.create_bookings(t).report.collect()}
    remaining = dict(enumerate(available))
    want = {}
    for n, (model, q, minute) in sorted(enumerate(requests), key=lambda x: (x[1][2], x[0])):
        ok = q <= remaining[model]
        if ok:
            remaining[model] -= q
        want[f"c{n}"] = (ok, remaining[model])
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 5 * 1440)), min_size=3, max_size=50))
def test_unit_numbers_are_dense_per_model(spark, adds):
    eq = [{"id": i, "code": f"E{i}", "name": "x", "quantity": 0, "available_quantity": 0} for i in range(5)]
    units = [{"id": 100 + i, "equipment_id": i, "unit_no": 3 * i, "status": "available"} for i in range(5)]
    cmds = [cmd_row(f"c{n}", n, minute, "add_unit", {"equipment_id": model}) for n, (model, minute) in enumerate(adds)]
    t = tables(spark, equipment=eq, equipment_units=units, command_log=cmds)
    got = {r.command_id: r.unit_no for r in stock.add_units(t).report.collect()}
    nxt = {i: 3 * i for i in range(5)}
    want = {}
    for n, (model, minute) in sorted(enumerate(adds), key=lambda x: (x[1][1], x[0])):
        nxt[model] += 1
        want[f"c{n}"] = nxt[model]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 600), st.booleans()), min_size=5, max_size=120))
def test_throttle_equals_sequential_fold(spark, attempts):
    rows = [{"id": n, "ts": BASE + dt.timedelta(seconds=s), "ip": f"10.0.0.{ip}", "kind": "login",
             "success": ok and n % 3 == 0} for n, (ip, s, ok) in enumerate(attempts)]
    t = tables(spark, access_log=rows)
    got = {r.id: r.blocked for r in throttle_logins(t.access_log, limit=3, window_seconds=60).collect()}
    want = {}
    state = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["id"])):
        count, reset_at = state.get(r["ip"], (0, None))
        t_ = r["ts"]
        if reset_at is not None and t_ < reset_at:
            if count >= 3:
                want[r["id"]] = True
                continue
            count += 1
        else:
            count, reset_at = 1, t_ + dt.timedelta(seconds=60)
        if r["success"]:
            count, reset_at = 0, None
        state[r["ip"]] = (count, reset_at)
        want[r["id"]] = False
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6 * 1440)), min_size=2, max_size=60),
       st.integers(0, 50))
def test_manifest_numbers_are_dense_in_command_order(spark, fulfils, stored_max):
    from stockyard.operators import requests
    reqs = [{"id": r, "type": "equipment", "purpose": "p", "status": "approved", "manifest_seq_no": None}
            for r in range(31)]
    reqs.append({"id": 99, "type": "equipment", "purpose": "p", "status": "approved", "manifest_seq_no": stored_max})
    cmds = [cmd_row(f"c{n}", n, minute - minute % 30, "fulfill", {}, request_id=r) for n, (r, minute) in enumerate(fulfils)]
    t = tables(spark, user_requests=reqs, command_log=cmds)
    got = {r.request_id: r.manifest_seq_no for r in requests.assign_manifest_numbers(t).report.collect()}
    first = {}
    for n, (r, minute) in sorted(enumerate(fulfils), key=lambda x: (x[1][1] - x[1][1] % 30, x[0])):
        first.setdefault(r, None)
    want = {r: stored_max + i + 1 for i, r in enumerate(first)}
    assert got == want
