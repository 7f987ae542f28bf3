WITH quartiles AS (
    SELECT procedure_id, place_of_service, count(billed_amount) AS peers,
           quantile_cont(billed_amount::DOUBLE, 0.25)::DECIMAL(14, 4) AS q1,
           quantile_cont(billed_amount::DOUBLE, 0.75)::DECIMAL(14, 4) AS q3
    FROM stored_claims
    GROUP BY ALL)
SELECT claim_id, procedure_id, place_of_service, billed_amount, peers, q1, q3,
       if(billed_amount > q3, 'high', 'low') AS direction
FROM stored_claims JOIN quartiles USING (procedure_id, place_of_service)
WHERE peers >= 20 AND billed_amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
