SELECT *
FROM {{ corrected_claims }}
