SELECT *
FROM {{ valid_claims }}
WHERE billed_amount = 99999.99
