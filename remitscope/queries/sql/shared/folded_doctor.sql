[lower($1.first_name), lower($1.last_name), lower($1.specialty), lower($1.credentials),
 lower($1.city), lower($1.state), lower($1.entity_type)]
