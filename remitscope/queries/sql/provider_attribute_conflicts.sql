SELECT npi_number, attribute, {{ plain(raw) }} AS attribute_value, count(*) AS n_lines
FROM (SELECT *, {{ npi }} AS npi_number FROM staging_medicare)
UNPIVOT INCLUDE NULLS (
    raw FOR attribute IN (first_name, last_name, provider_type, credentials, city, state, entity_code))
WHERE npi_number IS NOT NULL
GROUP BY npi_number, attribute, attribute_value
QUALIFY count(*) OVER (PARTITION BY npi_number, attribute) > 1
