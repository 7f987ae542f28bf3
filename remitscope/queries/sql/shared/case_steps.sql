(SELECT *, action IN ('administrative closure', 'closure notice', 'met requirements') AS closes
 FROM (SELECT {{ plain(case_id) }} AS case_id, {{ plain(state) }} AS state,
              {{ plain(action) }} AS action, {{ action_date }} AS day
       FROM staging_hospitals)
 WHERE case_id <> '' AND action <> '' AND day IS NOT NULL)
