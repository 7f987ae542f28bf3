SELECT procedure_id, count(*) AS claims, sum(total_services)::BIGINT AS services,
       min(billed_amount) FILTER (billed_up_to * 10 >= whole) AS billed_p10,
       min(billed_amount) FILTER (billed_up_to * 2 >= whole) AS billed_p50,
       min(billed_amount) FILTER (billed_up_to * 10 >= whole * 9) AS billed_p90,
       min(paid_amount) FILTER (paid_up_to * 2 >= whole) AS paid_p50
FROM (SELECT *, sum(total_services) OVER (PARTITION BY procedure_id) AS whole,
             sum(total_services) OVER (PARTITION BY procedure_id ORDER BY billed_amount) AS billed_up_to,
             sum(total_services) OVER (PARTITION BY procedure_id ORDER BY paid_amount) AS paid_up_to
      FROM {{ valid_claims }}
      WHERE procedure_id IS NOT NULL AND total_services > 0)
GROUP BY procedure_id
