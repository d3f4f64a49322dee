-- Exact median and 90th percentile of quantity per line status.
WITH u AS (SELECT DISTINCT line_id, line_status, qty FROM order_lines WHERE qty IS NOT NULL)
SELECT line_status,
       count(*) AS n,
       CAST(quantile_cont(qty, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(qty, 0.9) AS DOUBLE) AS p90
FROM u
GROUP BY line_status
