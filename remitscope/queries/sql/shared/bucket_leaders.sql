(WITH pay AS (
     SELECT lower(department_type) AS bucket, min(department_type) AS spelling, doctor_id,
            first_name || ' ' || last_name AS top_provider, sum(paid) AS top_provider_paid
     FROM {{ claims }}
     JOIN stored_doctors USING (doctor_id)
     JOIN stored_departments USING (department_id)
     GROUP BY ALL),
 buckets AS (
     SELECT bucket, min(spelling) AS department_type, max(top_provider_paid) AS highest,
            sum(top_provider_paid) AS dept_total
     FROM pay
     GROUP BY bucket)
 SELECT department_type, top_provider, top_provider_paid, dept_total
 FROM pay JOIN buckets
   ON pay.bucket IS NOT DISTINCT FROM buckets.bucket
  AND top_provider_paid IS NOT DISTINCT FROM highest)
