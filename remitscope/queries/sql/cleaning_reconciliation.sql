SELECT count(*) AS original, count(*) FILTER (valid) AS cleaned,
       count(*) FILTER (NOT valid) AS removed, count(*) FILTER (c.rejected) AS rejected,
       count(*) FILTER (NOT valid AND NOT c.rejected) AS unexplained, unexplained = 0 AS reconciles
FROM {{ claims }} c
