SELECT npi, hcpcs_code, beneficiaries AS total_beneficiaries, services AS total_services
FROM {{ read_lines }}
