-- Rows breaking not-null, domain, unique and foreign-key rules, per table, rule and column.
WITH v AS (
    SELECT 'users' AS table_name, 'not_null' AS rule, 'email' AS column_name FROM users WHERE email IS NULL
    UNION ALL SELECT 'users', 'not_null', 'name' FROM users WHERE name IS NULL
    UNION ALL SELECT 'users', 'not_null', 'role' FROM users WHERE role IS NULL
    UNION ALL SELECT 'equipment', 'not_null', 'name' FROM equipment WHERE name IS NULL
    UNION ALL SELECT 'equipment', 'not_null', 'code' FROM equipment WHERE code IS NULL
    UNION ALL SELECT 'equipment', 'not_null', 'category' FROM equipment WHERE category IS NULL
    UNION ALL SELECT 'equipment', 'not_null', 'status' FROM equipment WHERE status IS NULL
    UNION ALL SELECT 'equipment_units', 'not_null', 'equipment_id' FROM equipment_units WHERE equipment_id IS NULL
    UNION ALL SELECT 'equipment_units', 'not_null', 'unit_no' FROM equipment_units WHERE unit_no IS NULL
    UNION ALL SELECT 'equipment_units', 'not_null', 'status' FROM equipment_units WHERE status IS NULL
    UNION ALL SELECT 'bookings', 'not_null', 'user_id' FROM bookings WHERE user_id IS NULL
    UNION ALL SELECT 'bookings', 'not_null', 'start_date' FROM bookings WHERE start_date IS NULL
    UNION ALL SELECT 'bookings', 'not_null', 'end_date' FROM bookings WHERE end_date IS NULL
    UNION ALL SELECT 'bookings', 'not_null', 'purpose' FROM bookings WHERE purpose IS NULL
    UNION ALL SELECT 'bookings', 'not_null', 'status' FROM bookings WHERE status IS NULL
    UNION ALL SELECT 'stock_items', 'not_null', 'name' FROM stock_items WHERE name IS NULL
    UNION ALL SELECT 'stock_items', 'not_null', 'code' FROM stock_items WHERE code IS NULL
    UNION ALL SELECT 'user_requests', 'not_null', 'type' FROM user_requests WHERE type IS NULL
    UNION ALL SELECT 'user_requests', 'not_null', 'purpose' FROM user_requests WHERE purpose IS NULL
    UNION ALL SELECT 'user_requests', 'not_null', 'status' FROM user_requests WHERE status IS NULL
    UNION ALL SELECT 'user_request_items', 'not_null', 'item_type' FROM user_request_items WHERE item_type IS NULL
    UNION ALL SELECT 'users', 'domain', 'role' FROM users WHERE role NOT IN
        ('admin', 'executive', 'dept_head', 'user', 'manager', 'technician', 'employee')
    UNION ALL SELECT 'equipment', 'domain', 'status' FROM equipment WHERE status NOT IN
        ('available', 'booked', 'in-use', 'maintenance', 'broken')
    UNION ALL SELECT 'equipment_units', 'domain', 'status' FROM equipment_units WHERE status NOT IN
        ('available', 'in-use', 'maintenance', 'broken', 'retired', 'reserved', 'booked')
    UNION ALL SELECT 'bookings', 'domain', 'status' FROM bookings WHERE status NOT IN
        ('pending', 'approved', 'rejected', 'active', 'completed', 'cancelled', 'returning')
    UNION ALL SELECT 'user_requests', 'domain', 'status' FROM user_requests WHERE status NOT IN
        ('pending', 'approved', 'rejected', 'waiting_pickup', 'in_use', 'pending_return', 'returning', 'completed',
         'cancelled', 'fulfilled')
    UNION ALL SELECT 'user_requests', 'domain', 'type' FROM user_requests WHERE type NOT IN ('equipment', 'supply')
    UNION ALL SELECT 'user_request_items', 'domain', 'item_type' FROM user_request_items
        WHERE item_type NOT IN ('equipment', 'supply')
    UNION ALL SELECT 'users', 'unique', 'id' FROM users WHERE id IN (SELECT id FROM users GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'equipment', 'unique', 'id' FROM equipment WHERE id IN (SELECT id FROM equipment GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'equipment_units', 'unique', 'id' FROM equipment_units
        WHERE id IN (SELECT id FROM equipment_units GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'bookings', 'unique', 'id' FROM bookings WHERE id IN (SELECT id FROM bookings GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'maintenance_records', 'unique', 'id' FROM maintenance_records
        WHERE id IN (SELECT id FROM maintenance_records GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'stock_items', 'unique', 'id' FROM stock_items WHERE id IN (SELECT id FROM stock_items GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'stock_additions', 'unique', 'id' FROM stock_additions
        WHERE id IN (SELECT id FROM stock_additions GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'user_requests', 'unique', 'id' FROM user_requests
        WHERE id IN (SELECT id FROM user_requests GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'user_request_items', 'unique', 'id' FROM user_request_items
        WHERE id IN (SELECT id FROM user_request_items GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'users', 'unique', 'email' FROM users WHERE email IN (SELECT email FROM users GROUP BY email HAVING count(*) > 1)
    UNION ALL SELECT 'equipment', 'unique', 'code' FROM equipment WHERE code IN (SELECT code FROM equipment GROUP BY code HAVING count(*) > 1)
    UNION ALL SELECT 'stock_items', 'unique', 'code' FROM stock_items
        WHERE code IN (SELECT code FROM stock_items GROUP BY code HAVING count(*) > 1)
    UNION ALL SELECT 'equipment_units', 'orphan', 'equipment_id' FROM equipment_units u
        WHERE u.equipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM equipment e WHERE e.id = u.equipment_id)
    UNION ALL SELECT 'bookings', 'orphan', 'equipment_id' FROM bookings b
        WHERE b.equipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM equipment e WHERE e.id = b.equipment_id)
    UNION ALL SELECT 'user_request_items', 'orphan', 'request_id' FROM user_request_items i
        WHERE i.request_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_requests r WHERE r.id = i.request_id)
    UNION ALL SELECT 'stock_additions', 'orphan', 'stock_item_id' FROM stock_additions a
        WHERE a.stock_item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_items s WHERE s.id = a.stock_item_id)
)
SELECT table_name, rule, column_name, count(*) AS violations FROM v GROUP BY ALL
