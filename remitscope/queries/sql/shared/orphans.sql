SELECT '$1' AS foreign_key, count($1) AS orphans, count(DISTINCT $1) AS missing_keys,
       count(*) - count($1) AS null_keys
FROM stored_claims ANTI JOIN $2 USING ($1)
