-- Manifest numbers for fulfilled requests: stored ones kept, others continue one sequence.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id FROM command_log
    WHERE action = 'fulfill' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), f AS (
    SELECT r.id AS request_id, r.manifest_seq_no, r.manifest_doc_no, r.manifest_ref,
           min(c.ts) AS ts, arg_min(c.seq, (c.ts, c.seq)) AS seq
    FROM c JOIN user_requests r ON r.id = c.request_id
    GROUP BY r.id, r.manifest_seq_no, r.manifest_doc_no, r.manifest_ref
), n AS (
    SELECT request_id, ts,
           CAST((SELECT coalesce(max(manifest_seq_no), 0) FROM user_requests)
                + row_number() OVER (ORDER BY ts, seq, request_id) AS INTEGER) AS s
    FROM f WHERE manifest_seq_no IS NULL
)
SELECT request_id, manifest_seq_no, manifest_doc_no, manifest_ref, FALSE AS assigned FROM f
WHERE manifest_seq_no IS NOT NULL
UNION ALL
SELECT request_id, s,
       'EQ.' || strftime(timezone('UTC', ts), '%Y') || '-' || lpad(CAST(s AS VARCHAR), CAST(greatest(4, length(CAST(s AS VARCHAR))) AS INTEGER), '0'),
       'ON/' || lpad(CAST(s AS VARCHAR), CAST(greatest(3, length(CAST(s AS VARCHAR))) AS INTEGER), '0') || '-'
           || strftime(timezone('UTC', ts), '%d/%m/%Y'),
       TRUE
FROM n
