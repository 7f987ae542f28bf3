SELECT *
FROM stored_claims
ORDER BY claim_id
LIMIT 5
