SELECT min(h.action) AS action, count(*) AS cnt
FROM staging_hospitals h
GROUP BY lower(h.action)
