SELECT case_id, min(day) AS opened_on,
       if(last(closes ORDER BY day, closes), max(day), NULL) AS closed_on,
       (closed_on - opened_on)::INTEGER AS days_to_close, count(*) AS n_steps,
       string_agg(action, ' > ' ORDER BY day, action) AS action_path
FROM (SELECT DISTINCT case_id, day, action, closes FROM {{ case_steps }})
GROUP BY case_id
