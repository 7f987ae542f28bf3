SELECT *, latest_status <> highest_status AS differs
FROM (SELECT {{ plain(hosp_name) }} AS hospital_name, {{ plain(hosp_address) }} AS address,
             {{ plain(a.city) }} AS city, lower(a.state) AS state,
             last(label ORDER BY day NULLS FIRST, place) AS latest_status, max(day) AS status_date,
             arg_max(label, place) AS highest_status
      FROM (SELECT *, {{ action_date }} AS day FROM {{ recognised_actions }}) a
      WHERE hosp_name IS NOT NULL
      GROUP BY ALL)
