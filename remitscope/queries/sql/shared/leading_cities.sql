(SELECT min(d.city) AS city, count(DISTINCT doctor_id) AS providers, count(*) AS claims,
        sum(paid) AS total_paid, sum(billed) AS total_billed
 FROM {{ claims }} JOIN stored_doctors d USING (doctor_id)
 GROUP BY lower(d.city)
 HAVING claims > 500
 ORDER BY total_paid DESC NULLS LAST, lower(d.city) NULLS FIRST
 LIMIT 20)
