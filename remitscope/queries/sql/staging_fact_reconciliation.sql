SELECT outcome, count(*) AS n_lines, sum(paid_amount::DECIMAL(26, 2) * services) AS total_paid
FROM {{ screened_lines }}
GROUP BY outcome
