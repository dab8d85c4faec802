-- Active stock items below their minimum.
SELECT id, code, name, quantity, min_quantity, min_quantity - quantity AS shortfall
FROM stock_items WHERE coalesce(is_active, TRUE) AND quantity < min_quantity
