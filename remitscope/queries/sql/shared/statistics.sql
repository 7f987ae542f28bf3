count($1) AS n, avg($1) AS mean, stddev_samp($1) AS std, min($1) AS min_value,
quantile_cont($1, 0.25) AS p25, quantile_cont($1, 0.5) AS p50, quantile_cont($1, 0.75) AS p75,
max($1) AS max_value
