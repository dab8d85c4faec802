-- Work orders after the overdue sweep at 2026-01-01 00:00 UTC.
SELECT id, status AS old_status,
       CASE WHEN status = 'scheduled' AND scheduled_date < DATE '2026-01-01' THEN 'overdue' ELSE status END AS status,
       coalesce(status = 'scheduled' AND scheduled_date < DATE '2026-01-01', FALSE) AS changed
FROM maintenance_records
