coalesce((SELECT arg_min(label, place)
          FROM {{ department_terms }}
          WHERE lower($1) = term OR (anywhere AND contains(lower($1), term))),
         'Specialty Medicine')
