WITH providers AS (
    SELECT DISTINCT {{ npi }} AS natural_key, lower(npi), lower(first_name), lower(last_name),
           lower(provider_type), lower(credentials), lower(city), lower(state), lower(entity_code)
    FROM staging_medicare),
procedures AS (
    SELECT DISTINCT lower(hcpcs_code) AS natural_key, lower(hcpcs_desc), lower(hcpcs_drug_ind)
    FROM staging_medicare)
SELECT 'npi_number' AS column_name, 'unique' AS rule, count(natural_key) AS violations
FROM (SELECT natural_key FROM providers GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'hcpcs_code', 'unique', count(natural_key)
FROM (SELECT natural_key FROM procedures GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'icd10_code', 'unique', count(*)
FROM (SELECT lower(icd10_code) FROM {{ diagnosis_lines }} GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'department_name', 'not_null', count(*) - count(provider_type) FROM staging_medicare
UNION ALL
SELECT 'hospital_name', 'not_null', count(*) - count(hosp_name)
FROM {{ recognised_actions }}
WHERE lower(state) = 'il'
