CASE WHEN regexp_full_match(trim(npi, ' '), '[0-9]{1,18}') THEN trim(npi, ' ')::BIGINT END
