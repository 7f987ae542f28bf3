SELECT claim_id, w.correction_id, w.corrected_at, corrections,
       CASE WHEN w.change_type = 'delete' THEN 'deleted'
            WHEN claim_id IN (SELECT claim_id FROM stored_claims) THEN 'replaced'
            ELSE 'created' END AS outcome,
       c.* EXCLUDE (claim_id, hospital_id, correction_id)
FROM {{ winners }} w
JOIN (SELECT claim_id, count(DISTINCT correction_id) AS corrections
      FROM claim_corrections
      GROUP BY claim_id) USING (claim_id)
LEFT JOIN {{ corrected_claims }} c USING (claim_id)
