SELECT count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (hospital_id) FROM stored_claims))
           AS duplicate_rows,
       count(*) - count(DISTINCT claim_id) AS duplicate_claim_ids,
       count(*) - (SELECT count(*)
                   FROM (SELECT DISTINCT * EXCLUDE (claim_id, hospital_id) FROM stored_claims))
           AS duplicate_content
FROM stored_claims
