-- All columns but the surrogate key.
SELECT icd10_code, description, coalesce(label, 'Other') AS category
FROM {{ diagnosis_lines }} LEFT JOIN {{ diagnosis_chapters }} ON code = lower(raw_line[1:1])
QUALIFY row_number() OVER (PARTITION BY lower(icd10_code) ORDER BY raw_line) = 1
