SELECT make_timestamp(epoch_us(corrected_at))::DATE AS correction_date, change_type,
       count(*) AS corrections,
       count(*) FILTER (epoch_us(received_at) - epoch_us(corrected_at) > 86400000000)
           AS late_corrections,
       count(*) FILTER (paid_amount > billed_amount OR allowed_amount > billed_amount)
           AS still_rejected
FROM (SELECT DISTINCT * FROM claim_corrections)
GROUP BY ALL
