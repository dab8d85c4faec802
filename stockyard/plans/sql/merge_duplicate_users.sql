WITH named AS (SELECT id, created_at, lower(trim(email, ' ')) AS email FROM users),
ranked AS (
  SELECT id, first_value(id) OVER (PARTITION BY email ORDER BY created_at, id) AS kept_id FROM named WHERE email <> ''),
refs AS (
  SELECT unnest([user_id, approved_by, fulfilled_by]) AS id FROM user_requests
  UNION ALL SELECT unnest([user_id, approved_by]) FROM bookings
  UNION ALL SELECT unnest([returned_by, checked_by]) FROM booking_return_inspections
  UNION ALL SELECT technician_id FROM maintenance_records
  UNION ALL SELECT added_by FROM stock_additions)
SELECT r.id AS removed_id, r.kept_id, (SELECT count(*) FROM refs WHERE refs.id = r.id) AS moved
FROM ranked r WHERE r.id <> r.kept_id
