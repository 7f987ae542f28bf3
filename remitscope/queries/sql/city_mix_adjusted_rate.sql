SELECT state, city, count(*) AS claims, {{ rate(sum(paid), sum(billed)) }} AS actual_rate,
       sum(billed * specialty_rate) / sum(billed) AS expected_rate,
       {{ rate(actual_rate, expected_rate) }} AS location_index
FROM (SELECT lower(state) AS state, lower(city) AS city, billed, paid,
             {{ rate(sum(paid) OVER peers, sum(billed) OVER peers) }} AS specialty_rate
      FROM {{ claims }} JOIN stored_doctors USING (doctor_id)
      WHERE billed_amount > 0 AND total_services > 0 AND paid_amount IS NOT NULL
      WINDOW peers AS (PARTITION BY lower(specialty)))
GROUP BY state, city
