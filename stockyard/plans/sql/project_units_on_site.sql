-- Units, models and requests per project among units whose latest request is open.
WITH held AS (
    SELECT u.id AS unit_id, u.equipment_id, r.id AS request_id, r.status, r.project_name,
           row_number() OVER (PARTITION BY u.id ORDER BY r.created_at DESC, r.id DESC, i.id DESC) AS rn
    FROM equipment_units u
    JOIN equipment e ON e.id = u.equipment_id
    JOIN user_request_items i ON list_contains(i.unit_ids, u.id)
    JOIN user_requests r ON r.id = i.request_id AND r.status NOT IN ('pending', 'rejected')
)
SELECT project_name, count(*) AS units, count(DISTINCT equipment_id) AS models,
       count(DISTINCT request_id) AS requests
FROM held
WHERE rn = 1 AND status IN ('waiting_pickup', 'in_use', 'pending_return', 'returning')
GROUP BY project_name
