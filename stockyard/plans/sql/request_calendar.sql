-- Dated equipment requests past approval with the sorted distinct names of their models.
SELECT r.id AS request_id, r.status, r.project_name, r.start_date, r.end_date, r.manifest_to,
       r.purpose,
       (SELECT string_agg(DISTINCT e.name, ', ' ORDER BY e.name COLLATE "C")
          FROM user_request_items i JOIN equipment e ON e.id = i.equipment_id
         WHERE i.request_id = r.id AND i.item_type = 'equipment') AS equipment_names
FROM user_requests r
WHERE r.type = 'equipment' AND r.status NOT IN ('pending', 'rejected') AND r.start_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM user_request_items i WHERE i.request_id = r.id AND i.item_type = 'equipment')
