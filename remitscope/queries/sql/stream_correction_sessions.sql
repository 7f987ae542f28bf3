WITH pauses AS (
    SELECT *, epoch_us(corrected_at) - lag(epoch_us(corrected_at)) OVER in_order AS pause
    FROM (SELECT DISTINCT * FROM claim_corrections WHERE doctor_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY doctor_id ORDER BY corrected_at, correction_id)),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 1800000000) OVER (PARTITION BY doctor_id ORDER BY corrected_at)
               AS burst
    FROM pauses)
SELECT doctor_id, min(corrected_at) AS first_corrected_at, max(corrected_at) AS last_corrected_at,
       count(*) AS corrections, count(DISTINCT claim_id) AS claims
FROM numbered
GROUP BY doctor_id, burst
