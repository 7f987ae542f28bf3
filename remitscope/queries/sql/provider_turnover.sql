WITH earlier AS (
    SELECT DISTINCT npi_number, {{ plain(specialty) }} AS specialty
    FROM stored_doctors
    WHERE npi_number IS NOT NULL),
later AS (
    SELECT DISTINCT {{ npi }} AS npi_number, {{ plain(provider_type) }} AS specialty
    FROM staging_medicare
    WHERE npi_number IS NOT NULL),
moves AS (
    SELECT specialty, 'stayed' AS kind
    FROM (FROM earlier INTERSECT FROM later)
    UNION ALL
    SELECT specialty, if(npi_number IN (SELECT npi_number FROM later), 'out', 'departed')
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT specialty, if(npi_number IN (SELECT npi_number FROM earlier), 'in', 'arrived')
    FROM (FROM later EXCEPT FROM earlier))
SELECT specialty, count(*) FILTER (kind = 'stayed') AS stayed,
       count(*) FILTER (kind = 'out') AS switched_out, count(*) FILTER (kind = 'departed') AS departed,
       count(*) FILTER (kind = 'in') AS switched_in, count(*) FILTER (kind = 'arrived') AS arrived
FROM moves
GROUP BY specialty
