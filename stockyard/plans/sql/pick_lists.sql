-- Pick-list entries from name upserts; the first command by (ts, seq) creates each.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, try_cast(payload AS JSON) AS j FROM command_log WHERE action = 'upsert_name'
), e AS (
    SELECT command_id, seq, ts, j ->> 'list' AS list, j ->> 'name' AS name,
           CASE WHEN j ->> 'list' = 'subcategory' THEN j ->> 'category' END AS category
    FROM c
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.list') = 'VARCHAR' AND json_type(j, '$.name') = 'VARCHAR'
)
SELECT list, category, name, first(command_id ORDER BY ts, seq) AS first_command_id, min(ts) AS created_at
FROM e GROUP BY list, category, name
