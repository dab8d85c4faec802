WITH due AS (
  SELECT id, maintenance_interval_days AS every,
         coalesce(next_maintenance_date, last_maintenance_date + maintenance_interval_days) AS due FROM equipment),
days AS (SELECT unnest(range(0, 366)) AS d),
planned AS (
  SELECT DISTINCT id AS equipment_id, greatest(due, DATE '2025-01-01') + d::int AS scheduled_date, d = 0 AND due < DATE '2025-01-01' AS overdue
  FROM due, days WHERE due IS NOT NULL AND (d = 0 OR (every >= 1 AND d % every = 0)))
SELECT * FROM planned p
WHERE scheduled_date <= DATE '2026-01-01'
  AND NOT EXISTS (SELECT 1 FROM maintenance_records m
                  WHERE m.type = 'routine' AND m.equipment_id = p.equipment_id AND m.scheduled_date = p.scheduled_date)
