-- All columns but the surrogate key.
WITH codes AS (
    SELECT min(hcpcs_code) AS spelling FROM staging_medicare GROUP BY lower(hcpcs_code)),
specialties AS (
    SELECT min(provider_type) AS spelling FROM staging_medicare GROUP BY lower(provider_type))
SELECT npi_number, codes.spelling AS hcpcs_code, NULL::BIGINT AS hospital_id,
       specialties.spelling AS department_name, beneficiaries AS total_beneficiaries,
       services AS total_services, billed_amount, allowed_amount, paid_amount, standardized_amount,
       place_of_service
FROM {{ screened_lines }} line
JOIN codes ON lower(codes.spelling) = lower(line.hcpcs_code)
JOIN specialties ON lower(specialties.spelling) = {{ plain(provider_type) }}
WHERE outcome = 'loaded'
