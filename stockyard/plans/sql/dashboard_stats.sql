-- One-row dashboard counters.
SELECT (SELECT count(*) FROM equipment) AS equipment_total,
       (SELECT count(*) FROM equipment WHERE status = 'available') AS equipment_available,
       (SELECT count(*) FROM bookings WHERE status = 'pending') AS bookings_pending,
       (SELECT count(*) FROM bookings WHERE status = 'active') AS bookings_active,
       (SELECT count(*) FROM maintenance_records WHERE status IN ('scheduled', 'in-progress')) AS maintenance_open,
       (SELECT count(*) FROM stock_items) AS stock_total,
       (SELECT count(*) FROM equipment_units) AS units_total,
       (SELECT count(*) FROM equipment_units WHERE status = 'available') AS units_available,
       (SELECT count(*) FROM equipment_units WHERE status IN ('in-use', 'reserved', 'booked')) AS units_in_use,
       (SELECT count(*) FROM equipment_units WHERE status = 'maintenance') AS units_maintenance,
       (SELECT count(*) FROM equipment_units WHERE status IN ('broken', 'retired')) AS units_rejected,
       (SELECT count(*) FROM equipment_units WHERE status NOT IN
           ('available', 'in-use', 'reserved', 'booked', 'maintenance', 'broken', 'retired')) AS units_other
