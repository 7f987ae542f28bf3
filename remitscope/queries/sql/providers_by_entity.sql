SELECT min(d.entity_type) AS entity_type, count(*) AS providers
FROM stored_doctors d
GROUP BY lower(d.entity_type)
