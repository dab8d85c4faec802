-- Model-days whose pending, approved or active bookings hold more units than the model has.
WITH d AS (
    SELECT b.equipment_id, b.quantity,
           unnest(generate_series(CAST(timezone('UTC', b.start_date) AS DATE),
                                  CAST(timezone('UTC', b.end_date) AS DATE), INTERVAL 1 DAY)) AS day
    FROM bookings b
    WHERE b.status IN ('pending', 'approved', 'active') AND b.equipment_id IS NOT NULL
      AND CAST(timezone('UTC', b.end_date) AS DATE) >= CAST(timezone('UTC', b.start_date) AS DATE)
), h AS (
    SELECT equipment_id, CAST(day AS DATE) AS day, sum(quantity) AS booked_quantity, count(*) AS bookings FROM d GROUP BY ALL
)
SELECT h.equipment_id, h.day, CAST(h.booked_quantity AS BIGINT) AS booked_quantity, h.bookings,
       (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = h.equipment_id) AS units,
       CAST(h.booked_quantity - (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = h.equipment_id) AS BIGINT) AS over_by
FROM h
WHERE h.booked_quantity > (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = h.equipment_id)
