SELECT doctor_id, total_paid, rank() OVER best_first AS paid_rank,
       sum(total_paid) OVER best_first AS cumulative_paid,
       {{ rate(cumulative_paid, sum(total_paid) OVER ()) }} AS cumulative_share
FROM (SELECT doctor_id, sum(paid) AS total_paid
      FROM {{ claims }}
      WHERE doctor_id IS NOT NULL AND paid_amount > 0 AND total_services > 0
      GROUP BY doctor_id)
WINDOW best_first AS (ORDER BY total_paid DESC)
