-- Sessions of each account's orders, split where more than 30 days pass without an order.
WITH o AS (SELECT account_id, order_id, order_ts, total,
                  lag(order_ts) OVER (PARTITION BY account_id ORDER BY order_ts, order_id) AS prev_ts
           FROM order_headers WHERE account_id IS NOT NULL),
     f AS (SELECT *, CASE WHEN prev_ts IS NULL
                            OR epoch_us(order_ts) - epoch_us(prev_ts) > 30 * 86400000000
                          THEN 1 ELSE 0 END AS starts
           FROM o),
     s AS (SELECT *, sum(starts) OVER (PARTITION BY account_id ORDER BY order_ts, order_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
           FROM f)
SELECT account_id, CAST(session_no AS BIGINT) AS session_no,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(*) AS n_orders, CAST(sum(total) AS DECIMAL(22,2)) AS session_total
FROM s
GROUP BY account_id, session_no
