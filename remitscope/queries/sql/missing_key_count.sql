SELECT count(*) - count(nullif(npi, '')) AS missing_npi
FROM staging_medicare
