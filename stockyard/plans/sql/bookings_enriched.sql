-- Bookings with model, requester and approver records (NULL when unmatched).
SELECT b.id, b.equipment_id, b.user_id, b.quantity, b.start_date, b.end_date, b.purpose, b.status,
       coalesce(b.booking_source, 'cart') AS booking_source, b.approved_by, b.approved_at,
       b.rejection_reason, b.created_at,
       CASE WHEN e.id IS NOT NULL THEN {'id': e.id, 'name': e.name, 'code': e.code, 'category': e.category} END AS equipment,
       CASE WHEN u.id IS NOT NULL THEN {'id': u.id, 'name': u.name, 'email': u.email, 'department': u.department} END AS "user",
       CASE WHEN a.id IS NOT NULL THEN {'id': a.id, 'name': a.name, 'email': a.email, 'department': a.department} END AS approver
FROM bookings b
LEFT JOIN equipment e ON e.id = b.equipment_id
LEFT JOIN users u ON u.id = b.user_id
LEFT JOIN users a ON a.id = b.approved_by
