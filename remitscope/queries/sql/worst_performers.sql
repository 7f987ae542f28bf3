WITH labelled AS (
    SELECT lower(department_type) AS department_type, lower(specialty) AS specialty, billed, paid
    FROM {{ claims }}
    JOIN stored_doctors USING (doctor_id)
    LEFT JOIN stored_departments USING (department_id)),
totals AS (
    SELECT scope, department_type, specialty, count(*) AS total_claims,
           {{ rate(sum(paid) * 100, sum(billed) * 100) }} AS collection_rate
    FROM (SELECT 'department' AS scope, * FROM labelled
          UNION ALL
          SELECT 'all', * REPLACE (NULL AS department_type) FROM labelled)
    GROUP BY ALL)
SELECT *,
       (row_number() OVER (PARTITION BY scope, department_type
                           ORDER BY collection_rate NULLS FIRST, specialty NULLS FIRST))::INTEGER
           AS list_position
FROM totals
WHERE total_claims > 100
QUALIFY list_position <= 15
