SELECT tbl, rows_loaded
FROM (SELECT count(DISTINCT npi_number) AS dim_doctors,
             count(DISTINCT lower(nullif(hcpcs_code, ''))) AS dim_procedures,
             count(DISTINCT lower(provider_type)) AS dim_departments,
             (SELECT count(*) FROM {{ hospital_records }}) AS dim_hospitals,
             (SELECT count(DISTINCT lower(icd10_code)) FROM {{ diagnosis_lines }}) AS dim_diagnoses,
             count(*) FILTER (outcome = 'loaded') AS fact_claims
      FROM {{ screened_lines }})
UNPIVOT (rows_loaded FOR tbl IN (COLUMNS(*)))
