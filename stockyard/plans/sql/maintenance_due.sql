-- Models due for maintenance on or before 2026-01-01.
WITH d AS (
    SELECT id AS equipment_id, code, name,
           coalesce(next_maintenance_date,
                    CAST(last_maintenance_date + maintenance_interval_days AS DATE)) AS due_date
    FROM equipment
)
SELECT equipment_id, code, name, due_date, CAST(DATE '2026-01-01' - due_date AS INTEGER) AS days_overdue
FROM d WHERE due_date IS NOT NULL AND due_date <= DATE '2026-01-01'
