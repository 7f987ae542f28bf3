CASE WHEN regexp_full_match(trim(translate($1, ',$', ''), ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
     THEN try_cast(translate($1, ',$ ', '') AS DECIMAL(12, 2)) END
