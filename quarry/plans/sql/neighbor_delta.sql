-- Previous and next order of each account's orders and days since the previous one.
SELECT account_id, order_id, order_ts,
       lag(order_id) OVER w AS prev_order_id,
       lead(order_id) OVER w AS next_order_id,
       CAST(epoch_us(order_ts) - epoch_us(lag(order_ts) OVER w) AS DOUBLE)
         / CAST(86400000000 AS DOUBLE) AS days_since_prev
FROM order_headers
WHERE account_id IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY order_ts, order_id)
