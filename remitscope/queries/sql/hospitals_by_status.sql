SELECT state, compliance_status, count(*) AS hospitals,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state
FROM (SELECT {{ plain(hosp_name) }}, {{ plain(hosp_address) }}, {{ plain(city) }},
             lower(a.state) AS state, arg_max(label, place) AS compliance_status
      FROM {{ recognised_actions }} a
      WHERE hosp_name IS NOT NULL
      GROUP BY ALL)
GROUP BY state, compliance_status
