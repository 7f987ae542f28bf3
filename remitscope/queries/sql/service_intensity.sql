WITH own AS (
    SELECT doctor_id, procedure_id, sum(total_services) AS performed,
           sum(total_beneficiaries) AS patients
    FROM stored_claims
    WHERE total_services > 0 AND total_beneficiaries > 0
      AND doctor_id IS NOT NULL AND procedure_id IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT *, patients * (sum(performed) OVER peers / sum(patients) OVER peers) AS expected
    FROM own
    WINDOW peers AS (PARTITION BY procedure_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT doctor_id, count(*) AS procedures, sum(performed)::BIGINT AS services,
       sum(expected) AS expected_services, services / expected_services AS intensity
FROM compared
WHERE expected IS NOT NULL
GROUP BY doctor_id
