-- Models whose cached counters disagree with their units.
WITH a AS (
    SELECT e.id AS equipment_id, e.quantity,
           (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = e.id) AS actual_quantity,
           e.available_quantity,
           (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = e.id AND u.status = 'available') AS actual_available
    FROM equipment e
)
SELECT * FROM a WHERE quantity <> actual_quantity OR available_quantity <> actual_available
