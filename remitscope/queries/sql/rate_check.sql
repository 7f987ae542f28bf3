SELECT {{ statistics(collection_rate) }}, count(*) FILTER (collection_rate > 1) AS rates_above_one
FROM {{ valid_claims }}
