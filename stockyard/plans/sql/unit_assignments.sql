-- Distinct line-to-unit pairs for ids that name an existing unit.
SELECT DISTINCT i.id AS line_id, u.id AS unit_id, i.request_id, u.equipment_id
FROM user_request_items i JOIN equipment_units u ON list_contains(i.unit_ids, u.id)
