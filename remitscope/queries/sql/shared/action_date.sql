CASE WHEN contains(date_of_action, '0000') THEN NULL
     WHEN regexp_full_match(trim(date_of_action, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
     THEN try_strptime(trim(date_of_action, ' '), '%m/%d/%Y')::DATE
     WHEN regexp_full_match(trim(date_of_action, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN try_strptime(trim(date_of_action, ' '), '%Y-%m-%d')::DATE END
