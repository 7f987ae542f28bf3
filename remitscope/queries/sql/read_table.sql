SELECT *
FROM stored_claims
