SELECT * EXCLUDE (hospital_id)
FROM stored_claims
WHERE paid_amount > billed_amount
