SELECT *, {{ bucket(provider_type) }} AS department_type
FROM (SELECT provider_type, count(*) AS n_lines FROM staging_medicare GROUP BY ALL)
