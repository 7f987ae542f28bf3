SELECT *, {{ percent(total_paid, total_billed) }} AS collection_pct
FROM {{ write_offs }}
