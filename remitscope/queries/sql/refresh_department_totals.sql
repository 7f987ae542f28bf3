WITH corrected AS (SELECT * FROM {{ corrected_claims }})
SELECT coalesce(a.department_id, b.department_id) AS department_id,
       coalesce(a.claims, 0) AS total_claims, coalesce(a.billed, 0) AS total_billed,
       coalesce(a.paid, 0) AS total_paid, total_claims - coalesce(b.claims, 0) AS claims_change,
       total_billed - coalesce(b.billed, 0) AS billed_change,
       total_paid - coalesce(b.paid, 0) AS paid_change
FROM {{ department_totals(corrected) }} a
FULL JOIN {{ department_totals(stored_claims) }} b
  ON a.department_id IS NOT DISTINCT FROM b.department_id
