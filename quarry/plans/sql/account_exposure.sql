WITH l AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY line_id DESC) = 1
), c AS (
    SELECT order_id, CASE WHEN count(shipped_at) = count(*) THEN max(shipped_at) END AS closed FROM l GROUP BY 1
), o AS (
    SELECT account_id, order_ts, closed, coalesce(total, 0) AS total FROM order_headers LEFT JOIN c USING (order_id)
    WHERE account_id IS NOT NULL AND (closed IS NULL OR closed > order_ts)
), steps AS (
    SELECT account_id, t, sum(n) AS n, sum(m) AS m
    FROM (SELECT account_id, order_ts AS t, 1 AS n, total AS m FROM o
          UNION ALL SELECT account_id, closed, -1, -total FROM o WHERE closed IS NOT NULL) GROUP BY 1, 2
), level AS (
    SELECT account_id, t, sum(n) OVER w AS n, sum(m) OVER w AS m FROM steps WINDOW w AS (PARTITION BY account_id ORDER BY t)
), peak AS (
    SELECT account_id, max(n) AS n, max(m) AS m FROM level WHERE n > 0 GROUP BY 1
)
SELECT account_id, CAST(p.n AS BIGINT) AS peak_orders, min(t) FILTER (l.n = p.n) AS peak_orders_at,
       CAST(p.m AS DECIMAL(38,2)) AS peak_total, min(t) FILTER (l.m = p.m) AS peak_total_at
FROM peak p JOIN level l USING (account_id) WHERE l.n > 0 GROUP BY account_id, p.n, p.m
