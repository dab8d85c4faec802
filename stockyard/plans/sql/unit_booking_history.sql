WITH lines AS (SELECT DISTINCT id, request_id, booking_id, unnest(unit_ids) AS unit_id FROM user_request_items WHERE booking_id IS NOT NULL)
SELECT l.unit_id, l.id AS line_id, u.unit_code, l.request_id, l.booking_id, b.user_id, b.start_date, b.end_date, b.status,
       (SELECT i.status FROM booking_return_inspections i WHERE i.booking_id = b.id ORDER BY i.created_at DESC, i.id DESC LIMIT 1) AS inspection_status
FROM lines l JOIN equipment_units u ON u.id = l.unit_id JOIN bookings b ON b.id = l.booking_id
