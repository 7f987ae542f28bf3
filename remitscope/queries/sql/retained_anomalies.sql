SELECT claim_id, anomaly, total_services, billed_amount, paid_amount, collection_rate
FROM (SELECT *, paid_amount = 0 AS zero_paid, total_services >= 100000 AS high_volume,
             billed_amount = 99999.99 AS placeholder_charge
      FROM {{ valid_claims }})
UNPIVOT (shown FOR anomaly IN (zero_paid, high_volume, placeholder_charge))
WHERE shown
