SELECT entity_code, hcpcs_drug_ind, count(*) AS n_lines,
       coalesce(entity_types.label, 'Unknown') AS entity_type,
       coalesce(procedure_categories.label, 'Other') AS category
FROM staging_medicare
LEFT JOIN {{ entity_types }} ON entity_types.code = lower(entity_code)
LEFT JOIN {{ procedure_categories }} ON procedure_categories.code = lower(hcpcs_drug_ind)
GROUP BY ALL
