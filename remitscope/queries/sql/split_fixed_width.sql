SELECT *
FROM {{ diagnosis_lines }}
