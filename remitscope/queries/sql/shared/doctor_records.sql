(SELECT npi_number, first_name, last_name, specialty, credentials, city, state, entity_type
 FROM (SELECT {{ npi }} AS npi_number,
              trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
              trim(provider_type, ' ') AS specialty, trim(credentials, ' ') AS credentials,
              trim(city, ' ') AS city, state, coalesce(label, 'Unknown') AS entity_type,
              count(*) AS n
       FROM staging_medicare LEFT JOIN {{ entity_types }} ON code = lower(entity_code)
       GROUP BY ALL)
 WHERE npi_number IS NOT NULL
 QUALIFY row_number() OVER (
     PARTITION BY npi_number
     ORDER BY n DESC, first_name NULLS FIRST, last_name NULLS FIRST, specialty NULLS FIRST,
              credentials NULLS FIRST, city NULLS FIRST, state NULLS FIRST, entity_type) = 1)
