SELECT *
FROM {{ specialty_leaders }}
