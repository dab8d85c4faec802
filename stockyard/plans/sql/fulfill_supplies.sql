-- Stock drawn per item by supply fulfilments, balances floored at zero.
WITH c AS (
    SELECT DISTINCT command_id, seq, ts, request_id, try_cast(payload AS JSON) AS j FROM command_log
    WHERE action = 'fulfill' AND request_id IS NOT NULL
), f AS (
    SELECT request_id, unnest(CAST(j -> '$.fulfillments' AS JSON[])) AS e FROM c WHERE json_type(j) = 'OBJECT'
), d AS (
    SELECT f.request_id, CAST(e ->> 'item_id' AS BIGINT) AS line_id, try_cast(e ->> 'fulfilled_quantity' AS INTEGER) AS q
    FROM f WHERE regexp_matches(e ->> 'item_id', '^[0-9]+$')
), g AS (
    SELECT stock_item_id, count(*) AS lines, CAST(sum(q) AS BIGINT) AS drawn FROM (
        SELECT d.request_id, d.line_id, d.q, i.stock_item_id FROM d
        JOIN (SELECT DISTINCT id, request_id, stock_item_id FROM user_request_items WHERE item_type = 'supply') i
          ON i.id = d.line_id AND i.request_id = d.request_id
        WHERE d.q > 0) x
    GROUP BY stock_item_id
)
SELECT g.stock_item_id, g.lines, g.drawn, CAST(greatest(0, s.quantity - g.drawn) AS INTEGER) AS quantity
FROM g JOIN stock_items s ON s.id = g.stock_item_id
