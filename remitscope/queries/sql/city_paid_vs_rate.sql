SELECT city, total_paid, collection_rate
FROM {{ cities }}
