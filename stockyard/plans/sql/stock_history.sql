-- Latest fifty restocks per stock item.
SELECT * FROM (
    SELECT stock_item_id,
           CAST(row_number() OVER (PARTITION BY stock_item_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
           id, quantity_added, note, added_by, created_at
    FROM stock_additions
) WHERE rank <= 50
