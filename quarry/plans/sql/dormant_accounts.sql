-- Accounts with no order in the 90 days before the latest order time in the data.
WITH last AS (SELECT account_id, max(order_ts) AS last_order_ts
              FROM order_headers WHERE account_id IS NOT NULL GROUP BY account_id),
     m AS (SELECT max(order_ts) AS latest FROM order_headers)
SELECT l.account_id,
       nullif(lower(trim(a.segment, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS segment,
       l.last_order_ts,
       CAST(epoch_us(m.latest) - epoch_us(l.last_order_ts) AS DOUBLE)
         / CAST(86400000000 AS DOUBLE) AS days_dormant
FROM last l
CROSS JOIN m
LEFT JOIN accounts a ON a.account_id = l.account_id
WHERE epoch_us(m.latest) - epoch_us(l.last_order_ts) > 90 * 86400000000
