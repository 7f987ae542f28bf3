SELECT count(*) AS medicare_rows,
       (SELECT count(*) FROM staging_hospitals) AS hospitals_rows,
       (SELECT count(*) FROM staging_icd10) AS icd10_rows,
       count(*) - count(nullif(npi, '')) AS missing_npi,
       count(DISTINCT lower(npi)) AS unique_providers,
       count(DISTINCT lower(hcpcs_code)) AS unique_procedures,
       (SELECT max(strlen(raw_line))::INTEGER FROM staging_icd10) AS longest_line
FROM staging_medicare
