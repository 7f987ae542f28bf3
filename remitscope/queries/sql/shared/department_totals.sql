(SELECT department_id, count(*) AS claims,
        coalesce(sum(billed_amount::DECIMAL(26, 2) * total_services), 0) AS billed,
        coalesce(sum(paid_amount::DECIMAL(26, 2) * total_services), 0) AS paid
 FROM $1
 GROUP BY department_id)
