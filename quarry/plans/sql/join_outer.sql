-- Header presence, owner and distinct line count for every order id in either table.
WITH c AS (SELECT order_id, count(DISTINCT line_id) AS n FROM order_lines GROUP BY order_id)
SELECT coalesce(h.order_id, c.order_id) AS order_id,
       h.order_id IS NOT NULL AS has_header,
       h.account_id,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_lines
FROM order_headers h
FULL OUTER JOIN c ON h.order_id = c.order_id
