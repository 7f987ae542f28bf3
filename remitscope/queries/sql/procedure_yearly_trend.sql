WITH both_years AS (
    SELECT hcpcs_code AS code, true AS earlier, total_services, paid_amount::DECIMAL(26, 2) AS payment
    FROM stored_claims JOIN stored_procedures USING (procedure_id)
    UNION ALL
    SELECT hcpcs_code, false, services, paid_amount
    FROM {{ read_lines }}),
totals AS (
    SELECT lower(code) AS hcpcs_code,
           CASE WHEN bool_and(earlier) THEN 'dropped'
                WHEN bool_or(earlier) THEN 'continued'
                ELSE 'new' END AS status,
           sum(if(earlier, total_services, 0))::BIGINT AS earlier_services,
           sum(if(earlier, 0, total_services))::BIGINT AS later_services,
           sum(if(earlier, payment * total_services, 0)) AS earlier_paid,
           sum(if(earlier, 0, payment * total_services)) AS later_paid
    FROM both_years
    WHERE code <> '' AND payment IS NOT NULL AND total_services > 0
    GROUP BY lower(code))
SELECT * EXCLUDE (cents),
       if(status = 'continued',
          {{ nearest(cents, earlier_services) }}::DECIMAL(35, 0) * 0.01, NULL) AS volume_effect,
       later_paid - earlier_paid - volume_effect AS price_effect
FROM (SELECT *, (later_services - earlier_services) * earlier_paid * 100 AS cents FROM totals)
