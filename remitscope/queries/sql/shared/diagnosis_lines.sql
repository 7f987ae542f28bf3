(SELECT raw_line, trim(raw_line[1:7], ' ') AS icd10_code, trim(raw_line[9:], ' ') AS description
 FROM staging_icd10
 WHERE raw_line <> '')
