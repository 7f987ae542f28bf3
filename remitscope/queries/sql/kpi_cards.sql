SELECT total_paid, total_billed, total_claims, collection_rate
FROM (SELECT {{ card_measures }} FROM {{ claims }})
