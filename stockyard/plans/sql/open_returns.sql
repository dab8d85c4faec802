-- Inspections opened by return commands.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, try_cast(payload AS JSON) AS j FROM command_log WHERE action = 'open_return'
), k AS (
    SELECT command_id, ts,
           CASE WHEN regexp_matches(j ->> 'booking_id', '^[0-9]+$') THEN CAST(j ->> 'booking_id' AS BIGINT) END AS booking_id,
           CASE WHEN regexp_matches(j ->> 'returned_by', '^[0-9]+$') THEN CAST(j ->> 'returned_by' AS BIGINT) END AS returned_by,
           j ->> 'notes' AS notes
    FROM c WHERE json_type(j) = 'OBJECT'
)
SELECT k.command_id, k.booking_id, b.id IS NOT NULL AS accepted,
       CASE WHEN b.id IS NULL THEN 'unknown_booking' END AS reason,
       CASE WHEN b.id IS NOT NULL THEN k.returned_by END AS returned_by,
       CASE WHEN b.id IS NOT NULL THEN 'pending' END AS status,
       CASE WHEN b.id IS NOT NULL THEN coalesce(k.notes, '') END AS notes,
       CASE WHEN b.id IS NOT NULL THEN k.ts END AS created_at
FROM k LEFT JOIN bookings b ON b.id = k.booking_id
