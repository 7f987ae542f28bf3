SELECT lower(d.specialty) AS specialty, lower(p.category) AS category,
       lower(c.place_of_service) AS place_of_service, count(*) AS claims,
       count(*) FILTER (paid_amount = 0) AS denied_claims, sum(billed) AS total_billed,
       sum(billed - allowed) AS above_fee_schedule,
       sum(if(paid_amount = 0, allowed, 0)) AS denied,
       sum(if(paid_amount = 0, 0, allowed - paid)) AS unpaid_remainder, sum(paid) AS total_paid
FROM (SELECT *, allowed_amount::DECIMAL(26, 2) * total_services AS allowed FROM {{ claims }}) c
LEFT JOIN stored_doctors d USING (doctor_id)
LEFT JOIN stored_procedures p USING (procedure_id)
WHERE valid AND total_services IS NOT NULL
GROUP BY ALL
