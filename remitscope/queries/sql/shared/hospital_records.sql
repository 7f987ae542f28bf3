(SELECT min(trim(hosp_name, ' ')) AS hospital_name, min(trim(hosp_address, ' ')) AS address,
        min(trim(a.city, ' ')) AS city, min(a.state) AS state,
        last(action ORDER BY place, action) AS compliance_status
 FROM {{ recognised_actions }} a
 WHERE lower(a.state) = 'il' AND hosp_name IS NOT NULL
 GROUP BY {{ plain(hosp_name) }}, {{ plain(hosp_address) }}, {{ plain(a.city) }})
