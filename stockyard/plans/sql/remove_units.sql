-- Models that lost units to remove commands, with counters lowered but never below zero.
WITH c AS (
    SELECT DISTINCT command_id, try_cast(payload AS JSON) AS j FROM command_log WHERE action = 'remove_unit'
), ids AS (
    SELECT DISTINCT CAST(j ->> 'unit_id' AS BIGINT) AS id FROM c
    WHERE json_type(j) = 'OBJECT' AND regexp_matches(j ->> 'unit_id', '^[0-9]+$')
), r AS (
    SELECT u.equipment_id, u.status FROM equipment_units u WHERE u.id IN (SELECT id FROM ids)
)
SELECT e.id AS equipment_id, count(*) AS removed, count(*) FILTER (WHERE r.status = 'available') AS removed_available,
       CAST(greatest(0, e.quantity - count(*)) AS INTEGER) AS quantity,
       CAST(greatest(0, e.available_quantity - count(*) FILTER (WHERE r.status = 'available')) AS INTEGER) AS available_quantity
FROM r JOIN equipment e ON e.id = r.equipment_id
GROUP BY e.id, e.quantity, e.available_quantity
