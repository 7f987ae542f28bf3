WITH claims AS (
    SELECT 2023 AS service_year, total_services, billed_amount, paid_amount
    FROM stored_claims
    UNION ALL
    SELECT 2024, services, billed_amount, paid_amount
    FROM {{ read_lines }}
    WHERE npi_number IS NOT NULL AND hcpcs_code <> '' AND measures_read
      AND {{ plain(provider_type) }} IN (SELECT lower(provider_type) FROM staging_medicare
                                         UNION
                                         SELECT lower(department_name) FROM stored_departments))
SELECT service_year, count(*) AS total_claims,
       sum(total_services)::BIGINT AS total_services_performed,
       sum(billed_amount::DECIMAL(26, 2) * total_services) AS total_billed,
       sum(paid_amount::DECIMAL(26, 2) * total_services) AS total_paid
FROM claims
GROUP BY service_year
