SELECT * EXCLUDE (place, label)
FROM {{ recognised_actions }}
WHERE lower(state) = 'il'
