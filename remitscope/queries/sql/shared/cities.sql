(SELECT min(d.city) AS city, {{ card_measures }}
 FROM {{ claims }} LEFT JOIN stored_doctors d USING (doctor_id)
 GROUP BY lower(d.city))
