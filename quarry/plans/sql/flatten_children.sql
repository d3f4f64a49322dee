-- Nested orders flattened back: one row per distinct line of an existing order,
-- plus one row with null position for each order without lines.
WITH u AS (SELECT DISTINCT * FROM order_lines
           WHERE order_id IN (SELECT order_id FROM order_headers))
SELECT order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY line_no, line_id) - 1 AS INTEGER) AS pos,
       line_id, line_no, sku, qty
FROM u
UNION ALL
SELECT h.order_id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER),
       CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
