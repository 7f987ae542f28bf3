SELECT count(*) AS zero_billed
FROM stored_claims
WHERE billed_amount = 0
