SELECT * EXCLUDE (hospital_id),
       (paid_amount > billed_amount) IS TRUE AS paid_above_billed,
       (allowed_amount > billed_amount) IS TRUE AS allowed_above_billed
FROM stored_claims
WHERE paid_above_billed OR allowed_above_billed
