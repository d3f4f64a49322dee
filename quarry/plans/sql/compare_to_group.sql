-- Lines priced strictly above the exact mean unit price of their product code.
WITH u AS (SELECT DISTINCT line_id, sku, unit_price FROM order_lines
           WHERE sku IS NOT NULL AND unit_price IS NOT NULL),
     s AS (SELECT sku, sum(unit_price) AS s, count(*) AS n FROM u GROUP BY sku)
SELECT u.line_id, u.sku, u.unit_price,
       CAST(s.s AS DOUBLE) / CAST(s.n AS DOUBLE) AS sku_mean
FROM u JOIN s ON u.sku = s.sku
WHERE u.unit_price * s.n > s.s
