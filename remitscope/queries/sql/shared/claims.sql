(SELECT *,
        billed_amount::DECIMAL(26, 2) * total_services AS billed,
        paid_amount::DECIMAL(26, 2) * total_services AS paid,
        coalesce(paid_amount <= billed_amount AND allowed_amount <= billed_amount, false) AS valid,
        coalesce(paid_amount > billed_amount OR allowed_amount > billed_amount, false) AS rejected
 FROM stored_claims)
