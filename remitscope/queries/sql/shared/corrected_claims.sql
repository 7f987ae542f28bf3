(SELECT *, NULL::BIGINT AS correction_id
 FROM stored_claims ANTI JOIN claim_corrections USING (claim_id)
 UNION ALL BY NAME
 SELECT w.* EXCLUDE (change_type, corrected_at, received_at), s.hospital_id
 FROM {{ winners }} w LEFT JOIN stored_claims s USING (claim_id)
 WHERE change_type <> 'delete')
