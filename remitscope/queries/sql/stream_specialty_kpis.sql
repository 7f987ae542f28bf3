SELECT {{ plain(provider_type) }} AS specialty, count(*) FILTER (usable) AS total_claims,
       count(*) FILTER (NOT usable) AS unusable_lines,
       sum(if(usable, billed_amount::DECIMAL(26, 2) * services, 0)) AS total_billed,
       sum(if(usable, paid_amount::DECIMAL(26, 2) * services, 0)) AS total_paid,
       {{ rate(total_paid, total_billed) }} AS collection_rate
FROM (SELECT *, services + billed_amount + paid_amount IS NOT NULL AS usable FROM {{ read_lines }})
GROUP BY specialty
