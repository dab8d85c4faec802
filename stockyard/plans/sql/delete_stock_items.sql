-- Deletion outcome for every stock item id and every id other tables refer to.
WITH ids AS (
    SELECT id FROM stock_items
    UNION SELECT stock_item_id FROM user_request_items WHERE stock_item_id IS NOT NULL
    UNION SELECT stock_item_id FROM stock_additions WHERE stock_item_id IS NOT NULL
)
SELECT i.id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM stock_items s WHERE s.id = i.id) THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM user_request_items l WHERE l.stock_item_id = i.id) THEN 'refused'
            ELSE 'deleted' END AS outcome
FROM ids i
