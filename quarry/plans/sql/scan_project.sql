-- Every raw line with its exact net amount.
SELECT line_id, order_id, line_no, sku,
       CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * (1 - discount) AS DECIMAL(38,4)) AS net_amount
FROM order_lines
