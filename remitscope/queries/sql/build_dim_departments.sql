-- All columns but the surrogate key.
SELECT department_name, {{ bucket(department_name) }} AS department_type, NULL::INTEGER AS floor
FROM (SELECT min(provider_type) AS department_name FROM staging_medicare GROUP BY lower(provider_type))
WHERE department_name IS NOT NULL
