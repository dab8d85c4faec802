-- One 30-day active booking per receive command and equipment line with units.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id FROM command_log
    WHERE action = 'receive' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), l AS (
    SELECT DISTINCT id, request_id, equipment_id, unit_ids FROM user_request_items
    WHERE item_type = 'equipment' AND len(unit_ids) > 0
)
SELECT c.command_id, l.id AS line_id, r.id AS request_id, l.equipment_id, r.user_id, r.purpose,
       r.fulfilled_by AS approved_by, CAST(len(l.unit_ids) AS INTEGER) AS quantity, c.ts AS start_date,
       c.ts + INTERVAL 30 DAY AS end_date, 'active' AS status, 'user_request' AS booking_source
FROM c JOIN user_requests r ON r.id = c.request_id JOIN l ON l.request_id = r.id
