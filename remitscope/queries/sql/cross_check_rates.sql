SELECT place_of_service, avg(rate) FILTER (valid) AS audit_rate, avg(rate) AS full_rate,
       (abs(audit_rate - full_rate) <= 0.001) IS TRUE AS agrees
FROM (SELECT *, {{ rate(paid_amount, billed_amount) }} AS rate FROM {{ claims }})
WHERE place_of_service IS NOT NULL
GROUP BY place_of_service
