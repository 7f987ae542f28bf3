SELECT max(strlen(raw_line))::INTEGER AS longest_line
FROM staging_icd10
