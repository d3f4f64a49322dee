-- Walks up from every category and adds its revenue to all that it meets, each once.
WITH RECURSIVE up(category_id, above) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT up.category_id, c.parent_id FROM up JOIN categories c ON c.category_id = up.above
    WHERE c.parent_id IN (SELECT category_id FROM categories)
), l AS (
    SELECT DISTINCT line_id, sku, coalesce(CAST(qty AS DECIMAL(10,0)) * unit_price * (1 - discount), 0) AS net FROM order_lines
), f AS (
    SELECT sku, category_id FROM sku_categories
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY assigned_at DESC, assignment_id DESC) = 1
), own AS (
    SELECT c.category_id, coalesce(sum(net), 0) AS own FROM categories c LEFT JOIN f USING (category_id) LEFT JOIN l USING (sku) GROUP BY 1
)
SELECT o.category_id, CAST(o.own AS DECIMAL(38,4)) AS own_revenue, CAST(sum(below.own) AS DECIMAL(38,4)) AS revenue
FROM own o JOIN up ON up.above = o.category_id JOIN own below ON below.category_id = up.category_id
GROUP BY o.category_id, o.own
