-- Each model's counters recomputed from its units.
SELECT e.id AS equipment_id,
       CAST((SELECT count(*) FROM equipment_units u WHERE u.equipment_id = e.id) AS INTEGER) AS quantity,
       CAST((SELECT count(*) FROM equipment_units u WHERE u.equipment_id = e.id AND u.status = 'available') AS INTEGER) AS available_quantity
FROM equipment e
