-- Equipment requests in use past their end date at 2026-01-01 00:00 UTC.
SELECT r.id AS request_id, r.user_id, u.name AS user_name, u.department AS user_department,
       r.project_name, r.end_date,
       CAST(DATE '2026-01-01' - r.end_date AS INTEGER) AS days_overdue
FROM user_requests r LEFT JOIN users u ON u.id = r.user_id
WHERE r.type = 'equipment' AND r.status = 'in_use' AND r.end_date IS NOT NULL
  AND CAST(r.end_date AS TIMESTAMP) < TIMESTAMP '2026-01-01 00:00:00'
