SELECT place_of_service, count(*) AS claims, avg(billed_amount) AS avg_billed,
       avg(allowed_amount) AS avg_allowed, avg(paid_amount) AS avg_paid,
       avg(collection_rate) AS avg_collection_rate
FROM {{ valid_claims }}
WHERE place_of_service IS NOT NULL
GROUP BY place_of_service
