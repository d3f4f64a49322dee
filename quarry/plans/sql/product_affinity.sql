WITH b AS (SELECT DISTINCT order_id, sku FROM order_lines WHERE sku IS NOT NULL),
s AS (SELECT sku, count(*) AS n FROM b GROUP BY 1),
p AS (
    SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS n_both
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT sku_a, sku_b, n_both, sa.n AS n_a, sb.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.sku = sku_a JOIN s sb ON sb.sku = sku_b
