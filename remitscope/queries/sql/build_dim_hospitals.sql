-- All columns but the surrogate key.
SELECT *
FROM {{ hospital_records }}
