-- Each unit of a known model with its latest holding request past approval (lateral top-1).
SELECT e.id AS equipment_id, e.category, e.code AS equipment_code, e.name AS equipment_name,
       u.id AS unit_id, u.unit_no, u.unit_code, u.status AS unit_status,
       c.request_id, c.request_status, c.project_name, c.manifest_doc_no, c.manifest_to,
       c.backload_doc_no,
       CAST(CASE WHEN c.backload_doc_no IS NOT NULL THEN c.n END AS INTEGER) AS backload_qty
FROM equipment_units u
JOIN equipment e ON e.id = u.equipment_id
LEFT JOIN LATERAL (
    SELECT r.id AS request_id, r.status AS request_status, r.project_name, r.manifest_doc_no,
           r.manifest_to, r.backload_doc_no, len(i.unit_ids) AS n
    FROM user_request_items i JOIN user_requests r ON r.id = i.request_id
    WHERE list_contains(i.unit_ids, u.id) AND r.status NOT IN ('pending', 'rejected')
    ORDER BY r.created_at DESC, r.id DESC, i.id DESC
    LIMIT 1
) c ON TRUE
