-- Highest numeric ST code and the next one, padded to three digits.
WITH n AS (
    SELECT max(CAST(regexp_extract(code, '^[Ss][Tt]([0-9]+)$', 1) AS BIGINT)) AS m
    FROM stock_items WHERE regexp_matches(code, '^[Ss][Tt][0-9]+$')
)
SELECT m AS max_number, 'ST' || lpad(CAST(coalesce(m, 0) + 1 AS VARCHAR),
       CAST(greatest(3, length(CAST(coalesce(m, 0) + 1 AS VARCHAR))) AS INTEGER), '0') AS next_code
FROM n
