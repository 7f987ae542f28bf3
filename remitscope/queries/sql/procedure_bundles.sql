WITH RECURSIVE billed AS (
    SELECT DISTINCT doctor_id, procedure_id
    FROM stored_claims
    WHERE doctor_id IS NOT NULL AND procedure_id IS NOT NULL),
common AS (
    SELECT *, (SELECT count(DISTINCT doctor_id) FROM billed) AS doctors,
           count(*) OVER (PARTITION BY procedure_id) AS providers
    FROM billed
    QUALIFY providers >= 5 AND providers * 200 >= doctors),
held AS (
    SELECT doctor_id, [procedure_id] AS items, doctors, providers, providers / doctors AS by_chance
    FROM common
    UNION ALL
    SELECT doctor_id, items || [procedure_id] AS larger, held.doctors,
           count(*) OVER (PARTITION BY items, procedure_id) AS holders,
           by_chance * common.providers / common.doctors
    FROM held JOIN common USING (doctor_id)
    WHERE procedure_id > items[-1] AND len(items) < 4
    QUALIFY holders >= 5 AND holders * 200 >= held.doctors)
SELECT array_to_string(items, ',') AS bundle, len(items)::INTEGER AS bundle_size, providers,
       providers / doctors AS support, providers / doctors / min(by_chance) AS lift
FROM held
WHERE len(items) > 1
GROUP BY items, providers, doctors
