-- All columns but the surrogate key.
WITH records AS (SELECT * FROM {{ doctor_records }}),
outcomes AS (
    SELECT npi_number, doctor_id AS stored_doctor_id,
           CASE WHEN doctor_id IS NULL THEN 'inserted'
                WHEN r.npi_number IS NULL THEN 'absent'
                WHEN {{ folded_doctor(s) }} IS DISTINCT FROM {{ folded_doctor(r) }} THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM stored_doctors s FULL JOIN records r USING (npi_number))
SELECT npi_number, stored_doctor_id, records.* EXCLUDE (npi_number), outcome
FROM outcomes JOIN records USING (npi_number)
WHERE outcome IN ('inserted', 'updated')
UNION ALL BY NAME
SELECT stored_doctor_id, s.* EXCLUDE (doctor_id, gender), outcome
FROM outcomes JOIN stored_doctors s ON doctor_id = stored_doctor_id
WHERE outcome IN ('absent', 'unchanged')
