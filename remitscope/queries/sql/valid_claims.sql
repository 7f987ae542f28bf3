SELECT *
FROM {{ valid_claims }}
