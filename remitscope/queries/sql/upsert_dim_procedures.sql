-- All columns but the surrogate key.
WITH records AS (SELECT * FROM {{ procedure_records }})
SELECT coalesce(s.hcpcs_code, r.hcpcs_code) AS hcpcs_code, procedure_id AS stored_procedure_id,
       r.* EXCLUDE (hcpcs_code), if(procedure_id IS NULL, 'inserted', 'refreshed') AS outcome
FROM records r LEFT JOIN stored_procedures s ON lower(s.hcpcs_code) = lower(r.hcpcs_code)
UNION ALL
SELECT hcpcs_code, procedure_id, description, category, avg_medicare_payment, 'absent'
FROM stored_procedures s ANTI JOIN records r ON lower(s.hcpcs_code) = lower(r.hcpcs_code)
