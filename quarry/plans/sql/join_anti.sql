-- Orders without any line.
SELECT *
FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
