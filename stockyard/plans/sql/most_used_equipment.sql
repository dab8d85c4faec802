-- The ten models on the most requests past approval.
WITH c AS (
    SELECT e.id AS equipment_id, e.name,
           (SELECT count(DISTINCT r.id) FROM user_requests r JOIN user_request_items i ON i.request_id = r.id
             WHERE i.equipment_id = e.id AND i.item_type = 'equipment'
               AND r.status NOT IN ('pending', 'rejected')) AS requests
    FROM equipment e
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, equipment_id) AS INTEGER) AS rank,
       equipment_id, name, requests
FROM c WHERE requests > 0 ORDER BY requests DESC, equipment_id LIMIT 10
