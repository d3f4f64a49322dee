-- Order headers left after deleting every requested order.
SELECT *
FROM order_headers
WHERE order_id NOT IN (SELECT order_id FROM order_cancels WHERE order_id IS NOT NULL)
