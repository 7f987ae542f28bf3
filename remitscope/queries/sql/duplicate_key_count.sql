SELECT count(*) - count(DISTINCT claim_id) AS duplicates
FROM stored_claims
