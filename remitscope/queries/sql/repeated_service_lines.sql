SELECT npi_number, lower(v.hcpcs_code) AS hcpcs_code, lower(v.place_of_service) AS place_of_service,
       sum(copies)::BIGINT AS n_lines, count(*) AS n_versions
FROM (SELECT *, {{ npi }} AS npi_number, count(*) AS copies FROM staging_medicare GROUP BY ALL) v
WHERE npi_number IS NOT NULL AND v.hcpcs_code <> ''
GROUP BY ALL
HAVING n_lines > 1
