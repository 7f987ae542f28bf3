SELECT rule, violations
FROM (SELECT count(*) FILTER (paid_amount > billed_amount) AS paid_above_billed,
             count(*) FILTER (allowed_amount > billed_amount) AS allowed_above_billed,
             count(*) FILTER (paid_amount > allowed_amount) AS paid_above_allowed,
             count(*) FILTER (billed_amount = 0) AS zero_billed
      FROM stored_claims)
UNPIVOT (violations FOR rule IN (COLUMNS(*)))
