WITH records AS (
    SELECT * EXCLUDE (n), [lower(specialty), lower(city), lower(state)] AS folded
    FROM (SELECT {{ npi }} AS npi_number, trim(provider_type, ' ') AS specialty,
                 trim(city, ' ') AS city, state, count(*) AS n
          FROM staging_medicare
          GROUP BY ALL)
    WHERE npi_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY npi_number
        ORDER BY n DESC, specialty NULLS FIRST, city NULLS FIRST, state NULLS FIRST) = 1),
kept AS (SELECT *, [lower(specialty), lower(city), lower(state)] AS folded FROM stored_doctors)
SELECT npi_number, doctor_id AS stored_doctor_id, s.specialty, s.city, s.state, 2023 AS from_year,
       if(r.folded IS NOT NULL AND r.folded IS DISTINCT FROM s.folded, 2023, NULL) AS to_year,
       to_year IS NULL AS is_current
FROM kept s LEFT JOIN records r USING (npi_number)
UNION ALL
SELECT npi_number, NULL, specialty, city, state, 2024, NULL, true
FROM records r
ANTI JOIN kept s ON s.npi_number = r.npi_number AND s.folded IS NOT DISTINCT FROM r.folded
