-- Work orders with model, technician and unit records (NULL when unmatched).
SELECT m.id, m.equipment_id, m.unit_id, m.technician_id, m.scheduled_date, m.completed_date,
       m.status, m.type, m.description, m.notes, m.cost,
       CASE WHEN e.id IS NOT NULL THEN {'id': e.id, 'name': e.name, 'code': e.code} END AS equipment,
       CASE WHEN t.id IS NOT NULL THEN {'id': t.id, 'name': t.name, 'email': t.email} END AS technician,
       CASE WHEN u.id IS NOT NULL THEN {'id': u.id, 'unit_no': u.unit_no, 'unit_code': u.unit_code} END AS unit
FROM maintenance_records m
LEFT JOIN equipment e ON e.id = m.equipment_id
LEFT JOIN users t ON t.id = m.technician_id
LEFT JOIN equipment_units u ON u.id = m.unit_id
