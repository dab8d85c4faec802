-- Requests after approve, reject, start-return and return commands (last command wins per field).
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, action, request_id, try_cast(payload AS JSON) AS j FROM command_log
    WHERE action IN ('approve_request', 'reject_request', 'start_return', 'return')
), k AS (
    SELECT c.* FROM c JOIN user_requests r ON r.id = c.request_id WHERE json_type(c.j) = 'OBJECT'
), agg AS (
    SELECT request_id, count(*) AS commands,
           first(action ORDER BY ts DESC, seq DESC) AS last_action,
           first(CASE WHEN regexp_matches(j ->> 'approved_by', '^[0-9]+$') THEN CAST(j ->> 'approved_by' AS BIGINT) END
                 ORDER BY ts DESC, seq DESC) FILTER (WHERE action = 'approve_request') AS by_,
           first(CAST(timezone('UTC', ts) AS TIMESTAMP) ORDER BY ts DESC, seq DESC) FILTER (WHERE action = 'approve_request') AS at_,
           count(*) FILTER (WHERE action = 'approve_request') AS n_appr,
           first(j ->> 'reason' ORDER BY ts DESC, seq DESC) FILTER (WHERE action = 'reject_request') AS reason_,
           count(*) FILTER (WHERE action = 'reject_request') AS n_rej,
           first(CAST(j -> 'return_notes' AS VARCHAR) ORDER BY ts DESC, seq DESC) FILTER (WHERE action = 'start_return') AS notes_,
           count(*) FILTER (WHERE action = 'start_return') AS n_ret
    FROM k GROUP BY request_id
)
SELECT a.request_id,
       CASE a.last_action WHEN 'approve_request' THEN 'approved' WHEN 'reject_request' THEN 'rejected'
                          WHEN 'start_return' THEN 'pending_return' ELSE 'returning' END AS status,
       CASE WHEN n_appr > 0 THEN by_ ELSE r.approved_by END AS approved_by,
       CASE WHEN n_appr > 0 THEN at_ ELSE r.approved_at END AS approved_at,
       CASE WHEN n_rej > 0 THEN reason_ ELSE r.rejected_reason END AS rejected_reason,
       CASE WHEN n_ret > 0 THEN notes_ ELSE r.return_notes END AS return_notes,
       a.commands
FROM agg a JOIN user_requests r ON r.id = a.request_id
