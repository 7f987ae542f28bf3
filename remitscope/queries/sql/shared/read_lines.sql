(SELECT *,
        (total_beneficiaries IS NULL) = (beneficiaries IS NULL)
        AND (total_services IS NULL) = (services IS NULL)
        AND (avg_submitted_charge IS NULL) = (billed_amount IS NULL)
        AND (avg_allowed_amount IS NULL) = (allowed_amount IS NULL)
        AND (avg_payment_amount IS NULL) = (paid_amount IS NULL)
        AND (avg_standardized_amount IS NULL) = (standardized_amount IS NULL) AS measures_read
 FROM (SELECT *,
              {{ npi }} AS npi_number,
              {{ count(total_beneficiaries) }} AS beneficiaries,
              {{ count(total_services) }} AS services,
              {{ amount(avg_submitted_charge) }} AS billed_amount,
              {{ amount(avg_allowed_amount) }} AS allowed_amount,
              {{ amount(avg_payment_amount) }} AS paid_amount,
              {{ amount(avg_standardized_amount) }} AS standardized_amount
       FROM staging_medicare))
