SELECT column_name, {{ statistics(number) }}
FROM (SELECT column_name
      FROM {{ claim_value_counts }}
      WHERE column_name NOT IN ('hospital_id', 'place_of_service'))
LEFT JOIN (UNPIVOT (SELECT COLUMNS(* EXCLUDE (place_of_service))::DOUBLE FROM stored_claims)
           ON COLUMNS(*) INTO NAME column_name VALUE number) USING (column_name)
GROUP BY column_name
