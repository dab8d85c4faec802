-- Distinct rows of unit code and holding request past approval, with model and requester.
SELECT DISTINCT u.unit_code, u.serial_number, e.name AS equipment_name, e.category,
       r.id AS request_id, r.status AS request_status, r.project_name, r.start_date, r.end_date,
       r.manifest_doc_no, r.backload_doc_no, r.purpose, r.created_at,
       us.name AS user_name, us.department AS user_department
FROM equipment_units u
JOIN equipment e ON e.id = u.equipment_id
JOIN user_request_items i ON list_contains(i.unit_ids, u.id)
JOIN user_requests r ON r.id = i.request_id
LEFT JOIN users us ON us.id = r.user_id
WHERE u.unit_code IS NOT NULL AND r.status NOT IN ('pending', 'rejected')
