(WITH offers AS (
     SELECT lower(hcpcs_code) AS folded, hcpcs_code, trim(hcpcs_desc, ' ') AS description,
            coalesce(label, 'Other') AS category, {{ amount(avg_payment_amount) }} AS payment
     FROM staging_medicare LEFT JOIN {{ procedure_categories }} ON code = lower(hcpcs_drug_ind)
     WHERE hcpcs_code <> ''),
 wordings AS (
     SELECT folded, description, category
     FROM offers
     GROUP BY folded, description, category
     QUALIFY row_number() OVER (
         PARTITION BY folded ORDER BY count(*) DESC, description NULLS FIRST, category) = 1),
 codes AS (
     SELECT folded, min(hcpcs_code) AS hcpcs_code, sum(payment) * 100 AS cents, count(payment) AS n
     FROM offers
     GROUP BY folded)
 SELECT hcpcs_code, description, category,
        ({{ nearest(cents, n) }}::DECIMAL(18, 0) * 0.01)::DECIMAL(12, 2) AS avg_medicare_payment
 FROM codes JOIN wordings USING (folded))
