-- Unit codes held by two or more units.
SELECT unit_code, count(*) AS units, count(DISTINCT equipment_id) AS models,
       list_sort(list(id)) AS unit_ids
FROM equipment_units WHERE unit_code IS NOT NULL GROUP BY unit_code HAVING count(*) >= 2
