SELECT count(DISTINCT lower(npi)) AS unique_providers,
       count(DISTINCT lower(hcpcs_code)) AS unique_procedures
FROM staging_medicare
