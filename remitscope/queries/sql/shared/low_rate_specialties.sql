(SELECT min(d.specialty) AS specialty, count(*) AS total_claims, sum(billed) AS billed_sum,
        sum(paid) AS paid_sum
 FROM {{ claims }} JOIN stored_doctors d USING (doctor_id)
 GROUP BY lower(d.specialty)
 HAVING total_claims > 100
 ORDER BY {{ rate(paid_sum * 100, billed_sum * 100) }} NULLS FIRST, lower(d.specialty) NULLS FIRST
 LIMIT 15)
