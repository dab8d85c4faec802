-- Known units listed on two or more distinct open requests.
WITH p AS (
    SELECT DISTINCT u.id AS unit_id, r.id AS request_id
    FROM equipment_units u
    JOIN user_request_items i ON list_contains(i.unit_ids, u.id)
    JOIN user_requests r ON r.id = i.request_id
    WHERE r.status IN ('waiting_pickup', 'in_use', 'pending_return', 'returning')
)
SELECT unit_id, count(*) AS open_requests, list_sort(list(request_id)) AS request_ids
FROM p GROUP BY unit_id HAVING count(*) >= 2
