SELECT lower(state) AS state, lower(city) AS city, count(*) AS claims, sum(paid) AS total_paid,
       sum(standardized_amount::DECIMAL(26, 2) * total_services) AS total_standardized,
       total_paid - total_standardized AS local_adjustment,
       {{ rate(total_paid, total_standardized) }} AS price_index
FROM {{ claims }} JOIN stored_doctors USING (doctor_id)
WHERE paid IS NOT NULL AND standardized_amount IS NOT NULL
GROUP BY 1, 2
