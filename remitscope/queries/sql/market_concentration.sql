SELECT *, {{ percent(top_provider_paid, dept_total) }} AS market_share_pct
FROM {{ bucket_leaders }}
