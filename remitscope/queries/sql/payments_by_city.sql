SELECT city, total_paid
FROM {{ cities }}
