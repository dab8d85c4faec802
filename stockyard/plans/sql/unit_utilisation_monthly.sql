-- Unit-days out on requests past approval per model and month, against unit-days owned.
WITH held AS (
    SELECT DISTINCT u.id AS unit_id, u.equipment_id, r.id AS request_id, r.start_date, r.end_date
    FROM equipment_units u
    JOIN user_request_items i ON list_contains(i.unit_ids, u.id)
    JOIN user_requests r ON r.id = i.request_id
    WHERE r.status NOT IN ('pending', 'rejected') AND r.start_date IS NOT NULL AND r.end_date IS NOT NULL
      AND r.end_date >= r.start_date
), days AS (
    SELECT equipment_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d FROM held
), out AS (
    SELECT equipment_id, strftime(d, '%Y-%m') AS month, count(*) AS unit_days_out,
           max(CAST(extract(day FROM last_day(d)) AS BIGINT)) AS month_days
    FROM days GROUP BY ALL
)
SELECT o.equipment_id, o.month, o.unit_days_out,
       (SELECT count(*) FROM equipment_units u WHERE u.equipment_id = o.equipment_id) * o.month_days AS unit_days_owned,
       o.unit_days_out / ((SELECT count(*) FROM equipment_units u WHERE u.equipment_id = o.equipment_id) * o.month_days)
           AS utilisation
FROM out o
