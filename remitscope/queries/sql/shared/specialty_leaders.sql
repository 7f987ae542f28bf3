(SELECT specialty, first_name || ' ' || last_name AS provider_name, city, total_paid,
        (rank() OVER (PARTITION BY lower(specialty) ORDER BY total_paid DESC NULLS LAST))::INTEGER
            AS rank_in_specialty
 FROM (SELECT doctor_id, sum(paid) AS total_paid FROM {{ claims }} GROUP BY ALL)
 JOIN stored_doctors USING (doctor_id)
 QUALIFY rank_in_specialty <= 3)
