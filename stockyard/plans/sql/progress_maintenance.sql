-- Work orders after start and complete commands.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, action, try_cast(payload AS JSON) AS j FROM command_log
    WHERE action IN ('start_maintenance', 'complete_maintenance')
), k AS (
    SELECT c.*, m.id, m.notes AS o_notes, m.cost AS o_cost, m.completed_date AS o_date
    FROM c JOIN maintenance_records m
      ON regexp_matches(c.j ->> 'maintenance_id', '^[0-9]+$') AND m.id = CAST(c.j ->> 'maintenance_id' AS BIGINT)
    WHERE json_type(c.j) = 'OBJECT'
)
SELECT id,
       CASE first(action ORDER BY ts DESC, seq DESC) WHEN 'complete_maintenance' THEN 'completed' ELSE 'in-progress' END AS status,
       coalesce(first(CAST(timezone('UTC', ts) AS DATE) ORDER BY ts DESC, seq DESC) FILTER (WHERE action = 'complete_maintenance'),
                any_value(o_date)) AS completed_date,
       coalesce(first(j ->> 'notes' ORDER BY ts DESC, seq DESC)
                    FILTER (WHERE action = 'complete_maintenance' AND j ->> 'notes' IS NOT NULL), any_value(o_notes)) AS notes,
       CAST(coalesce(first(CAST(j ->> 'cost' AS DECIMAL(10, 2)) ORDER BY ts DESC, seq DESC)
                    FILTER (WHERE action = 'complete_maintenance' AND j ->> 'cost' IS NOT NULL), any_value(o_cost)) AS DECIMAL(10, 2)) AS cost,
       count(*) AS commands
FROM k GROUP BY id
