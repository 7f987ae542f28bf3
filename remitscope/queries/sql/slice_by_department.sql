SELECT stored_claims.*
FROM stored_claims JOIN stored_departments USING (department_id)
WHERE lower(department_type) = (
    SELECT lower(department_type)
    FROM {{ claims }} JOIN stored_departments USING (department_id)
    WHERE department_type IS NOT NULL
    GROUP BY ALL
    ORDER BY sum(paid) DESC NULLS LAST, min(department_type)
    LIMIT 1)
