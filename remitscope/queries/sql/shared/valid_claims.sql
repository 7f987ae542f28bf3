(SELECT * EXCLUDE (hospital_id), {{ rate(paid_amount, billed_amount) }} AS collection_rate
 FROM stored_claims
 WHERE paid_amount <= billed_amount AND allowed_amount <= billed_amount)
