SELECT 'rows' AS check_name, 'stored_' || split_part(tbl, '_', 2) AS label, rows_loaded AS n
FROM {{ star_sizes }}
UNION ALL
SELECT 'providers_by_entity', min(entity_type), count(*)
FROM stored_doctors
GROUP BY lower(entity_type)
UNION ALL
SELECT 'specialties_by_department', min(department_type), count(*)
FROM stored_departments
GROUP BY lower(department_type)
