($1)::DOUBLE / nullif($2, 0)::DOUBLE
