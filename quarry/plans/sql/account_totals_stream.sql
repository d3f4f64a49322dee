SELECT o.account_id,
       count(*) FILTER (c.order_id IS NULL) AS n_orders,
       CAST(coalesce(sum(o.total) FILTER (c.order_id IS NULL), 0) AS DECIMAL(38,2)) AS total,
       max(o.order_ts) FILTER (c.order_id IS NULL) AS last_order_ts,
       count(c.order_id) AS n_cancelled
FROM order_headers o
LEFT JOIN (SELECT DISTINCT order_id FROM order_cancels) c ON o.order_id = c.order_id
GROUP BY o.account_id
