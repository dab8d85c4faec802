-- Outcome of every delete command, units freed and lines removed.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id FROM command_log
    WHERE action = 'delete_request' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), o AS (
    SELECT c.command_id, c.request_id, r.id AS rid, r.status, r.backload_doc_no,
           row_number() OVER (PARTITION BY c.request_id ORDER BY c.ts, c.seq, c.command_id) AS nth
    FROM c LEFT JOIN user_requests r ON r.id = c.request_id
), d AS (
    SELECT command_id, request_id, status,
           CASE WHEN rid IS NULL THEN 'unknown_request'
                WHEN backload_doc_no IS NOT NULL AND backload_doc_no <> '' THEN 'refused'
                WHEN nth = 1 THEN 'deleted' ELSE 'unknown_request' END AS outcome
    FROM o
)
SELECT d.command_id, d.request_id, d.outcome,
       CASE WHEN d.outcome = 'deleted' AND d.status <> 'cancelled' THEN
           (SELECT count(DISTINCT u.id) FROM user_request_items i JOIN equipment_units u ON list_contains(i.unit_ids, u.id)
             WHERE i.request_id = d.request_id) ELSE 0 END AS units_freed,
       CASE WHEN d.outcome = 'deleted' THEN
           (SELECT count(*) FROM user_request_items i WHERE i.request_id = d.request_id) ELSE 0 END AS lines_removed
FROM d
