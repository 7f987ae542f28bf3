SELECT raw_line
FROM staging_icd10
WHERE length(raw_line) > 0
