-- Yearly backload numbers for backloaded requests whose number is missing or empty.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id FROM command_log
    WHERE action = 'record_backload' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
), f AS (
    SELECT r.id AS request_id, r.backload_doc_no, min(c.ts) AS ts, arg_min(c.seq, (c.ts, c.seq)) AS seq
    FROM c JOIN user_requests r ON r.id = c.request_id GROUP BY r.id, r.backload_doc_no
), todo AS (
    SELECT request_id, strftime(timezone('UTC', ts), '%Y') AS y,
           row_number() OVER (PARTITION BY strftime(timezone('UTC', ts), '%Y') ORDER BY ts, seq, request_id) AS rk
    FROM f WHERE backload_doc_no IS NULL OR backload_doc_no = ''
), top AS (
    SELECT regexp_extract(backload_doc_no, '^EQ\.BL/([0-9]+)-', 1) AS y,
           max(CAST(regexp_extract(backload_doc_no, '^EQ\.BL/[0-9]+-([0-9]+)$', 1) AS BIGINT)) AS m
    FROM user_requests WHERE regexp_matches(backload_doc_no, '^EQ\.BL/[0-9]+-[0-9]+$') GROUP BY 1
), num AS (
    SELECT t.request_id, t.y, coalesce(top.m, 0) + t.rk AS n FROM todo t LEFT JOIN top ON top.y = t.y
)
SELECT request_id, backload_doc_no, FALSE AS assigned FROM f WHERE backload_doc_no IS NOT NULL AND backload_doc_no <> ''
UNION ALL
SELECT request_id, 'EQ.BL/' || y || '-' || lpad(CAST(n AS VARCHAR), CAST(greatest(4, length(CAST(n AS VARCHAR))) AS INTEGER), '0'), TRUE
FROM num
