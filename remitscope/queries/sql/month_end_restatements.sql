WITH versions AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS known_in
    FROM claim_corrections
    UNION ALL BY NAME
    SELECT *, 'stored' AS change_type, DATE '0001-01-01' AS known_in
    FROM stored_claims),
known AS (
    SELECT *
    FROM (SELECT DISTINCT known_in AS month_start FROM versions WHERE correction_id IS NOT NULL)
    JOIN versions ON known_in <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, claim_id
                               ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1)
SELECT month_start, count(*) FILTER (lives) AS total_claims,
       count(*) FILTER (lives AND (paid_amount > billed_amount OR allowed_amount > billed_amount))
           AS rejected_claims,
       coalesce(sum(billed_amount::DECIMAL(26, 2) * total_services) FILTER (lives), 0) AS total_billed,
       coalesce(sum(paid_amount::DECIMAL(26, 2) * total_services) FILTER (lives), 0) AS total_paid
FROM (SELECT *, change_type <> 'delete' AS lives FROM known)
GROUP BY month_start
