-- Stock search with no terms: every item.
SELECT id, name, code, category, unit, quantity, min_quantity, is_active
FROM stock_items
