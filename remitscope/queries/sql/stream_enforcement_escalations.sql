WITH steps AS (SELECT * FROM {{ case_steps }})
SELECT DISTINCT case_id, w.day AS warned_on, e.day AS escalated_on, e.action AS escalation,
       (e.day - w.day)::INTEGER AS days_after
FROM steps w JOIN steps e USING (case_id)
WHERE w.action = 'warning notice' AND e.action IN ('cap request', 'cmp notice')
  AND e.day - w.day BETWEEN 0 AND 90
