SELECT column_name, ordinal_position::INTEGER AS ordinal,
       replace(replace(lower(data_type), 'integer', 'int'), 'varchar', 'string') AS dtype,
       n_rows, non_null, n_rows - non_null AS n_nulls, non_null = 0 AS droppable
FROM {{ claim_value_counts }} JOIN information_schema.columns USING (column_name)
WHERE table_name = 'stored_claims'
