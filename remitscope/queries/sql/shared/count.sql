CASE WHEN NOT contains($1, '$') THEN try_cast(round({{ amount($1) }}) AS INTEGER) END
