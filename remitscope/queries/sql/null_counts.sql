SELECT column_name, n_rows - non_null AS nulls
FROM {{ claim_value_counts }}
