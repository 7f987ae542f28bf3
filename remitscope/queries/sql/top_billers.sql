SELECT doctor_id, first_name || ' ' || last_name AS provider_name, total_paid,
       (row_number() OVER (ORDER BY total_paid DESC NULLS LAST, doctor_id))::INTEGER AS list_position
FROM (SELECT doctor_id, sum(paid) AS total_paid FROM {{ claims }} GROUP BY ALL)
JOIN stored_doctors USING (doctor_id)
QUALIFY list_position <= 10
