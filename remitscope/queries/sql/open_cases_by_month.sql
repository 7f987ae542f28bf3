WITH steps AS (SELECT * FROM {{ case_steps }} WHERE state <> ''),
cases AS (
    SELECT state, date_trunc('month', min(day)) AS opened_in,
           if(last(closes ORDER BY day, closes), date_trunc('month', max(day)), NULL) AS closed_in
    FROM steps
    GROUP BY state, case_id),
months AS (
    SELECT state,
           unnest(generate_series(min(opened_in), (SELECT max(day) FROM steps), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM cases
    GROUP BY state)
SELECT state, month_start, count(*) FILTER (opened_in = month_start) AS opened,
       count(*) FILTER (closed_in = month_start) AS closed,
       count(*) FILTER (opened_in <= month_start AND (closed_in <= month_start) IS NOT TRUE)
           AS still_open
FROM months JOIN cases USING (state)
GROUP BY ALL
