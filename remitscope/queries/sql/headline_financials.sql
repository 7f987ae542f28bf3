SELECT total_claims, total_services_performed,
       {{ dollar_text(billed_sum) }} AS total_billed,
       {{ dollar_text(paid_sum) }} AS total_paid,
       {{ percent(paid_sum, billed_sum) }} || '%' AS payment_to_charge_rate
FROM (SELECT count(*) AS total_claims, sum(total_services)::BIGINT AS total_services_performed,
             sum(billed) AS billed_sum, sum(paid) AS paid_sum
      FROM {{ claims }})
