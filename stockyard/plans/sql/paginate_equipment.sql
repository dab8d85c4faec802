-- First page of twenty equipment rows, newest first, with the total.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS position, id, name, code,
           category, created_at, (SELECT count(*) FROM equipment) AS total
    FROM equipment
) WHERE position BETWEEN 1 AND 20
