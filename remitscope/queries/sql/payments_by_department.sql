SELECT min(d.department_type) AS department_type, sum(paid) AS total_paid
FROM {{ claims }} LEFT JOIN stored_departments d USING (department_id)
GROUP BY lower(d.department_type)
