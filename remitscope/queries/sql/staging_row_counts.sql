SELECT *
FROM (VALUES ('medicare', (SELECT count(*) FROM staging_medicare)),
             ('hospitals', (SELECT count(*) FROM staging_hospitals)),
             ('icd10', (SELECT count(*) FROM staging_icd10))) counts(source, total_rows)
