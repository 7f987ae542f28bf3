SELECT 'department' AS scope, min(d.department_type) AS department_type, {{ card_measures }}
FROM {{ claims }} LEFT JOIN stored_departments d USING (department_id)
GROUP BY lower(d.department_type)
UNION ALL
SELECT 'all', NULL, {{ card_measures }}
FROM {{ claims }}
