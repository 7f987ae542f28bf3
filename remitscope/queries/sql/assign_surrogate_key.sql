-- All columns but the surrogate key.
SELECT npi_number
FROM {{ doctor_records }}
