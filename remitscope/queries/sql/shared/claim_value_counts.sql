(UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM stored_claims)
 ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE non_null)
