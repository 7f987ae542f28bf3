SELECT npi, hcpcs_code, billed_amount AS avg_submitted_charge, allowed_amount AS avg_allowed_amount,
       paid_amount AS avg_payment_amount, standardized_amount AS avg_standardized_amount
FROM {{ read_lines }}
