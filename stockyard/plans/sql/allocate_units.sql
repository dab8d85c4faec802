WITH lines AS (
  SELECT DISTINCT ON (i.id) i.id AS line_id, i.request_id, i.equipment_id, i.quantity, r.start_date
  FROM user_request_items i JOIN user_requests r ON r.id = i.request_id
  WHERE i.item_type = 'equipment' AND i.equipment_id IS NOT NULL AND i.quantity > 0 AND r.status = 'approved'),
asked AS (
  SELECT *, sum(quantity) OVER (PARTITION BY equipment_id ORDER BY start_date NULLS LAST, request_id, line_id ROWS UNBOUNDED PRECEDING) AS upto FROM lines),
free AS (
  SELECT id, equipment_id, row_number() OVER (PARTITION BY equipment_id ORDER BY unit_no, id) AS place FROM equipment_units WHERE status = 'available')
SELECT line_id, request_id, a.equipment_id, quantity, coalesce(list(f.id ORDER BY place) FILTER (f.id IS NOT NULL), []) AS unit_ids,
       (quantity - count(f.id))::int AS missing
FROM asked a LEFT JOIN free f ON f.equipment_id = a.equipment_id AND f.place > a.upto - a.quantity AND f.place <= a.upto
GROUP BY line_id, request_id, a.equipment_id, quantity
