SELECT grouping(department_type, state, category, place_of_service)::INTEGER AS rolled_up,
       department_type, state, category, place_of_service, count(*) AS total_claims,
       count(DISTINCT doctor_id) AS providers, sum(billed) AS total_billed, sum(paid) AS total_paid,
       {{ rate(total_paid, total_billed) }} AS collection_rate
FROM (SELECT lower(department_type) AS department_type, lower(state) AS state,
             lower(category) AS category, lower(place_of_service) AS place_of_service,
             doctor_id, billed, paid
      FROM {{ claims }}
      LEFT JOIN stored_departments USING (department_id)
      LEFT JOIN stored_doctors USING (doctor_id)
      LEFT JOIN stored_procedures USING (procedure_id))
GROUP BY CUBE (department_type, state, category, place_of_service)
HAVING total_claims > 0
