-- Volume and revenue per product code bought in at least ten orders.
WITH u AS (SELECT DISTINCT * FROM order_lines WHERE sku IS NOT NULL)
SELECT sku,
       count(DISTINCT line_id) AS n_lines,
       count(DISTINCT order_id) AS n_orders,
       CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(CAST(qty AS DECIMAL(10,0)) * unit_price * (1 - discount)) AS DECIMAL(38,4)) AS revenue
FROM u
GROUP BY sku
HAVING count(DISTINCT order_id) >= 10
