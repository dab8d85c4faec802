"""Requisitions from hand-built documents."""
from stockyard.operators.requisitions import create_requisitions
from tests.helpers import tables, ts


def test_documents_are_taken_or_rejected_whole(spark):
    t = tables(spark, users=[{"id": 1, "email": "a@x", "name": "A", "role": "user"}], stock_items=[{"id": i, "code": f"ST{i}", "name": "Tape", "quantity": 3} for i in (5, 6)])
    documents = spark.createDataFrame(
        [("a", 1, "two items", ts("2024-01-01 09:00"), [(5, 4), (6, None)]), ("b", None, "no items", ts("2024-01-01 09:00"), []),
         ("c", 1, "unknown item", ts("2024-01-01 09:00"), [(5, 1), (7, 1)]), ("d", 2, "unknown user", ts("2024-01-01 09:00"), None)],
        "document_id string, user_id long, notes string, created_at timestamp, items array<struct<stock_item_id:long,quantity:int>>")
    result = create_requisitions(documents, t)
    rows = sorted(result.report.select("document_id", "position", "stock_item_id", "quantity", "status").collect())
    assert [tuple(r) for r in rows] == [("a", 1, 5, 4, "pending"), ("a", 2, 6, 1, "pending"), ("b", None, None, None, "pending")]
    assert {tuple(r) for r in result.rejects.collect()} == {("c", "unknown_stock_item"), ("d", "unknown_user")}
    headers = {r.id: r.notes for r in result.appends["requisitions"].collect()}
    assert sorted(headers.values()) == ["no items", "two items"]
    assert [headers[r.requisition_id] for r in result.appends["requisition_items"].collect()] == ["two items"] * 2
