"""Library functions without a report of their own: ingestion, lookup, upsert, codes."""

from stockyard.operators import reports, stock, tablejobs
from stockyard.operators.bookings import resolve_users
from stockyard.sources.ingest import ingest_json
from tests.helpers import frame, tables, ts


def test_ingest_json_keeps_fields_nested_json_and_blanks(spark):
    # Made-up request payloads, one of them cut off.
    texts = ['{"id": 1, "type": "equipment", "purpose": "p", "project_name": "  ", "extra": 5,'
             ' "return_notes": {"note": "ok"}}',
             '{"id": 2, "type": "supply", "purpose": "q", "project_name": "Site A"}',
             '{"id": 3, "type": "sup']
    df = spark.createDataFrame([(x,) for x in texts], "json string")
    rows = {r.id: r for r in ingest_json(df, "user_requests").collect() if r.id is not None}
    assert rows[1].project_name is None and rows[2].project_name == "Site A"
    assert rows[1].return_notes.replace(" ", "") == '{"note":"ok"}'
    assert "extra" not in ingest_json(df, "user_requests").columns
    assert sum(r._corrupt for r in ingest_json(df, "user_requests").collect()) == 1


def test_lookup_splits_found_and_missing(spark):
    users = frame(spark, "users", [{"id": 1, "email": "a@x"}, {"id": 2, "email": "b@x"}])
    keys = spark.createDataFrame([("a@x",), ("A@X",), ("a@x",)], "email string")
    found, missing = reports.lookup(users, keys, "email")
    assert [r.id for r in found.collect()] == [1]
    assert [r.email for r in missing.collect()] == ["A@X"]


def test_resolve_users_prefers_given_id(spark):
    users = frame(spark, "users", [{"id": 5, "email": "a@x"}, {"id": 3, "email": "a@x"}])
    rows = spark.createDataFrame([(9, "a@x"), (None, "a@x"), (None, "zz")], "given_user long, user_email string")
    got = sorted((r.user_email, r.user_id) for r in resolve_users(rows, users).collect())
    assert got == [("a@x", 3), ("a@x", 9), ("zz", None)]


def test_assign_stock_codes_continue_numerically(spark):
    t = tables(spark, stock_items=[{"id": 1, "code": "ST999", "name": "a"}, {"id": 2, "code": "st1000", "name": "b"}])
    new = spark.createDataFrame([("x", ts("2024-01-02 00:00")), ("y", ts("2024-01-01 00:00"))],
                                "name string, created_at timestamp")
    got = {r.name: r.code for r in stock.assign_stock_codes(t, new).collect()}
    assert got == {"y": "ST1001", "x": "ST1002"}


def test_upsert_modes(spark):
    base = spark.createDataFrame([(1, "Pumps", ts("2024-01-01 00:00"))], "id long, name string, updated_at timestamp")
    rows = spark.createDataFrame([(7, "Pumps", ts("2024-02-01 00:00")), (8, "Tools", ts("2024-02-02 00:00")),
                                  (9, "Tools", ts("2024-02-03 00:00"))], "id long, name string, updated_at timestamp")
    kept = {r.name: r.id for r in tablejobs.upsert(base, rows, ["name"], "insert_if_absent").collect()}
    assert kept == {"Pumps": 1, "Tools": 8}
    last = {r.name: r.id for r in tablejobs.upsert(base, rows, ["name"], "last_wins").collect()}
    assert last == {"Pumps": 7, "Tools": 9}


def test_delete_rows_reports_missing_ids(spark):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    left, missing = tablejobs.delete_rows(df, spark.createDataFrame([(2,), (3,)], "id long"))
    assert [r.id for r in left.collect()] == [1] and [r.id for r in missing.collect()] == [3]
