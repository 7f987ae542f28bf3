count(*) AS total_claims, sum(billed) AS total_billed, sum(paid) AS total_paid,
{{ rate(total_paid, total_billed) }} AS collection_rate
