"""Hand-built cases for row access, number previews and the status history of requests."""
import datetime as dt

from stockyard.operators import reports, timeline
from tests.helpers import command, ntz, rows_by, tables


def test_row_access_follows_role(spark):
    t = tables(
        spark,
        users=[{"id": i, "email": f"{i}@x", "name": str(i), "role": r} for i, r in enumerate(["user", "manager", "technician", "admin", "Admin"], 1)],
        bookings=[{"id": 1, "user_id": 1, "status": "pending"}, {"id": 2, "user_id": 1, "status": "approved"}, {"id": 3, "user_id": 3, "status": "pending"}],
        maintenance_records=[{"id": 1, "technician_id": 3}, {"id": 2, "technician_id": 1}])
    got = {k: tuple(v.values())[2:] for k, v in rows_by(reports.row_access_report(t), "user_id").items()}
    assert got == {1: (2, 1, 0, 0), 2: (3, 3, 0, 0), 3: (1, 1, 2, 1), 4: (3, 3, 2, 2), 5: (0, 0, 0, 0)}


def test_next_numbers_compare_as_numbers_and_by_year(spark):
    numbers = ["EQ.BL/2025-0009", "EQ.BL/2025-10000", "EQ.BL/2025-x7", "EQ.BL/2024-20000", None, ""]
    t = tables(spark, user_requests=[{"id": i, "backload_doc_no": n, "manifest_seq_no": i} for i, n in enumerate(numbers)])
    [row] = reports.next_document_numbers(t, dt.date(2025, 3, 9)).collect()
    assert tuple(row) == (10001, "EQ.BL/2025-10001", 6, "EQ.2025-0006", "ON/006-09/03/2025")
    [row] = reports.next_document_numbers(tables(spark), dt.date(2025, 3, 9)).collect()
    assert tuple(row) == (1, "EQ.BL/2025-0001", 1, "EQ.2025-0001", "ON/001-09/03/2025")


def test_status_history(spark):
    day = lambda n: f"2024-01-{n:02d} 09:00"
    steps = [(1, "approve_request"), (1, "approve_request"), (1, "fulfill"), (1, "cancel_request"), (1, "cancel_request"), (1, "delete_request"), (1, "receive"),
             (2, "receive"), (2, "cancel_request"), (2, "start_return"),        # completed supplies cannot be cancelled
             (3, "cancel_request"), (3, "approve_request"),                      # stored as cancelled
             (4, "approve_request"), (4, "cancel_request"), (4, "delete_request"),  # backloaded
             (5, "delete_request"), (5, "approve_request"), (9, "approve_request")]
    t = tables(
        spark,
        user_requests=[{"id": i, "type": "supply" if i == 2 else "equipment", "status": "cancelled" if i == 3 else "pending",
                        "backload_doc_no": "EQ.BL/2024-0001" if i == 4 else "", "created_at": ntz("2024-01-01 00:00")} for i in range(1, 6)],
        command_log=[command(str(n), n, day(n), action, request, {}) for n, (request, action) in enumerate(steps, 1)])
    got = [tuple(r)[:3] + tuple(x and x.astimezone(dt.timezone.utc).day for x in r[3:])
           for r in timeline.request_status_timeline(t).orderBy("request_id", "period").collect()]
    assert got == [(1, 1, "approved", 1, 3), (1, 2, "waiting_pickup", 3, 4), (1, 3, "cancelled", 4, 6),
                   (2, 1, "completed", 8, 10), (2, 2, "pending_return", 10, None), (3, 1, "approved", 12, None), (4, 1, "approved", 13, None)]
