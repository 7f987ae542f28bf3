SELECT * EXCLUDE (total_billed), {{ percent(total_paid, total_billed) }} AS collection_pct
FROM {{ leading_cities }}
