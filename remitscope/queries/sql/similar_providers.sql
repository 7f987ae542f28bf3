WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY doctor_id) AS size
    FROM (SELECT DISTINCT doctor_id, procedure_id FROM stored_claims WHERE procedure_id IS NOT NULL)
    QUALIFY size >= 8)
SELECT a.doctor_id AS doctor_a, b.doctor_id AS doctor_b, count(*) AS shared_procedures,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.procedure_id = b.procedure_id AND a.doctor_id < b.doctor_id
GROUP BY a.doctor_id, b.doctor_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
