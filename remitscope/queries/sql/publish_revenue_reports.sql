SELECT 'specialties' AS report, count(*) AS n_rows, sum(paid_sum) AS paid_covered
FROM {{ low_rate_specialties }}
UNION ALL
SELECT 'providers', count(*), sum(total_paid) FROM {{ specialty_leaders }}
UNION ALL
SELECT 'write_offs', count(*), sum(total_paid) FROM {{ write_offs }}
UNION ALL
SELECT 'cities', count(*), sum(total_paid) FROM {{ leading_cities }}
UNION ALL
SELECT 'concentration', count(*), sum(top_provider_paid) FROM {{ bucket_leaders }}
