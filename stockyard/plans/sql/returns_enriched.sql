-- Return inspections with booking, model and borrower fields.
SELECT i.id, i.booking_id, i.returned_by, i.status, i.notes, i.checked_by, i.checked_at, i.created_at,
       b.status AS booking_status, b.start_date, b.end_date, b.quantity, b.user_id,
       e.name AS equipment_name, e.code AS equipment_code, u.name AS user_name, u.email AS user_email
FROM booking_return_inspections i
LEFT JOIN bookings b ON b.id = i.booking_id
LEFT JOIN equipment e ON e.id = b.equipment_id
LEFT JOIN users u ON u.id = b.user_id
