SELECT id AS user_id, name, email,
  coalesce((SELECT list({'id': r.id, 'type': r.type, 'status': r.status, 'project_name': r.project_name, 'created_at': r.created_at} ORDER BY r.created_at DESC, r.id DESC)
            FROM user_requests r WHERE r.user_id = u.id), []) AS requests,
  coalesce((SELECT list({'id': b.id, 'equipment_id': b.equipment_id, 'quantity': b.quantity, 'status': b.status, 'created_at': b.created_at} ORDER BY b.created_at DESC, b.id DESC)
            FROM bookings b WHERE b.user_id = u.id), []) AS bookings,
  coalesce((SELECT list({'id': m.id, 'equipment_id': m.equipment_id, 'status': m.status, 'scheduled_date': m.scheduled_date} ORDER BY m.scheduled_date DESC, m.id DESC)
            FROM maintenance_records m WHERE m.technician_id = u.id), []) AS work_orders,
  (SELECT count(DISTINCT a.id) FROM access_log a WHERE a.user_id = u.id AND a.kind = 'login') AS logins,
  (SELECT count(DISTINCT a.id) FROM access_log a WHERE a.user_id = u.id AND a.kind = 'page') AS page_visits
FROM users u
