SELECT raw_line, coalesce(label, 'Other') AS category
FROM staging_icd10 LEFT JOIN {{ diagnosis_chapters }} ON code = lower(raw_line[1:1])
