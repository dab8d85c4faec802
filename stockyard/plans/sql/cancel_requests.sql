-- Outcome of every cancel command, with the distinct existing units each cancellation frees.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id FROM command_log
    WHERE action = 'cancel_request' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), o AS (
    SELECT c.command_id, c.request_id, r.id AS rid, r.status, r.backload_doc_no,
           row_number() OVER (PARTITION BY c.request_id ORDER BY c.ts, c.seq, c.command_id) AS nth
    FROM c LEFT JOIN user_requests r ON r.id = c.request_id
), d AS (
    SELECT command_id, request_id,
           CASE WHEN rid IS NULL THEN 'unknown_request'
                WHEN status NOT IN ('cancelled', 'completed') AND (backload_doc_no IS NULL OR backload_doc_no = '')
                     AND nth = 1 THEN 'cancelled'
                ELSE 'refused' END AS outcome
    FROM o
)
SELECT d.command_id, d.request_id, d.outcome,
       CASE WHEN d.outcome = 'cancelled' THEN
           (SELECT count(DISTINCT u.id) FROM user_request_items i JOIN equipment_units u ON list_contains(i.unit_ids, u.id)
             WHERE i.request_id = d.request_id) ELSE 0 END AS units_freed
FROM d
