-- Equipment search with no terms: every model.
SELECT id, name, code, category, status, quantity, available_quantity, created_at
FROM equipment
