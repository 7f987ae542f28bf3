WITH pay AS (
    SELECT lower(state) AS state, lower(city) AS city, lower(department_type) AS department_type,
           doctor_id, sum(paid) AS pay
    FROM {{ claims }}
    JOIN stored_doctors USING (doctor_id)
    JOIN stored_departments USING (department_id)
    WHERE paid_amount > 0 AND total_services > 0
    GROUP BY ALL),
shares AS (
    SELECT *, pay::DOUBLE / (sum(pay) OVER (PARTITION BY state, city, department_type))::DOUBLE AS part
    FROM pay)
SELECT state, city, department_type, count(*) AS providers, sum(pay) AS total_paid,
       max(part) AS top_share, list_sum(max(part, 4)) AS top4_share,
       10000 * sum(part * part) AS hhi
FROM shares
GROUP BY ALL
