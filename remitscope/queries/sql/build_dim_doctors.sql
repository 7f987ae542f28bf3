-- All columns but the surrogate key.
SELECT npi_number, first_name, last_name, specialty, NULL::VARCHAR AS gender, credentials, city,
       state, entity_type
FROM {{ doctor_records }}
