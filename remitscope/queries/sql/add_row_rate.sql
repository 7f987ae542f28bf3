SELECT *, {{ rate(paid_amount, billed_amount) }} AS collection_rate
FROM stored_claims
