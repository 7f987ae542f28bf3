SELECT specialty, total_claims,
       {{ dollar_text(billed_sum) }} AS total_billed,
       {{ dollar_text(paid_sum) }} AS total_paid,
       {{ percent(paid_sum, billed_sum) }} || '%' AS collection_rate
FROM {{ low_rate_specialties }}
