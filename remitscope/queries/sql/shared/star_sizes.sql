(VALUES ('fact_claims', (SELECT count(*) FROM stored_claims)),
        ('dim_doctors', (SELECT count(*) FROM stored_doctors)),
        ('dim_procedures', (SELECT count(*) FROM stored_procedures)),
        ('dim_departments', (SELECT count(*) FROM stored_departments))) sizes(tbl, rows_loaded)
