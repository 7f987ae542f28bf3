(SELECT *
 FROM claim_corrections
 QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY corrected_at DESC, correction_id DESC) = 1)
