WITH main AS (
    SELECT doctor_id, procedure_id AS main_procedure_id
    FROM {{ claims }}
    WHERE procedure_id IS NOT NULL
    GROUP BY doctor_id, procedure_id
    QUALIFY row_number() OVER (
        PARTITION BY doctor_id ORDER BY coalesce(sum(paid), 0) DESC, procedure_id) = 1),
cards AS (
    SELECT doctor_id, specialty, count(claim_id) AS claims,
           count(DISTINCT procedure_id) AS procedures, count(*) FILTER (rejected) AS rejected_claims,
           coalesce(sum(billed), 0) AS total_billed, coalesce(sum(paid), 0) AS total_paid
    FROM stored_doctors LEFT JOIN {{ claims }} USING (doctor_id)
    GROUP BY doctor_id, specialty)
SELECT cards.* EXCLUDE (specialty), {{ rate(total_paid, total_billed) }} AS collection_rate,
       main_procedure_id,
       cume_dist() OVER (PARTITION BY lower(specialty) ORDER BY total_paid) AS specialty_percentile
FROM cards LEFT JOIN main USING (doctor_id)
