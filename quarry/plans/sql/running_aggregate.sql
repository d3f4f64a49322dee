-- Cumulative and trailing seven-day spend per account, order by order.
SELECT account_id, order_id, order_ts,
       CAST(count(*) OVER w_upto AS BIGINT) AS cum_orders,
       CAST(sum(total) OVER w_upto AS DECIMAL(22,2)) AS cum_total,
       CAST(sum(total) OVER w_7d AS DECIMAL(22,2)) AS total_7d
FROM order_headers
WHERE account_id IS NOT NULL
WINDOW w_upto AS (PARTITION BY account_id ORDER BY order_ts, order_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w_7d AS (PARTITION BY account_id ORDER BY order_ts
                RANGE BETWEEN to_microseconds(604799999999) PRECEDING AND CURRENT ROW)
