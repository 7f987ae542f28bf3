SELECT lower(d.specialty) AS specialty,
       CASE WHEN rejected THEN 'rejected' WHEN valid THEN 'valid' ELSE 'incomplete' END AS verdict,
       count(*) AS claims, sum(paid) AS total_paid
FROM {{ claims }} LEFT JOIN stored_doctors d USING (doctor_id)
GROUP BY ALL
