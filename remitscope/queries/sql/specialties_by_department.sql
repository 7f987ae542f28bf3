SELECT min(d.department_type) AS department_type, count(*) AS specialties
FROM stored_departments d
GROUP BY lower(d.department_type)
