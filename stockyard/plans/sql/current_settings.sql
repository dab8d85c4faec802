-- The latest permission save by (ts, seq) wins.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, payload FROM command_log
    WHERE action = 'save_permissions' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
)
SELECT 'role_permissions' AS key, first(payload ORDER BY ts DESC, seq DESC) AS value,
       first(ts ORDER BY ts DESC, seq DESC) AS updated_at, count(*) AS writes
FROM c
