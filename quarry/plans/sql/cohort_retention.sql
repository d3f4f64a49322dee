WITH o AS (
    SELECT account_id, CAST(date_trunc('month', order_ts) AS DATE) AS m, total
    FROM order_headers WHERE account_id IS NOT NULL
), f AS (SELECT account_id, min(m) AS c FROM o GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM f GROUP BY 1),
grid AS (
    SELECT c, n, CAST(unnest(generate_series(CAST(c AS TIMESTAMP), CAST((SELECT max(m) FROM o) AS TIMESTAMP),
                                             INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes
), a AS (
    SELECT c, m, count(DISTINCT account_id) AS n_active, sum(total) AS spend FROM o JOIN f USING (account_id) GROUP BY 1, 2
)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INT) AS month_no, n AS cohort_size,
       coalesce(n_active, 0) AS n_active, coalesce(n_active, 0) / n AS retention,
       CAST(coalesce(spend, 0) AS DECIMAL(38, 2)) AS spend
FROM grid LEFT JOIN a USING (c, m)
