-- Lines enriched with owner, owner segment and order time.
SELECT l.line_id, l.order_id, l.line_no, h.account_id, a.segment, h.order_ts,
       CAST(CAST(l.qty AS DECIMAL(10,0)) * l.unit_price * (1 - l.discount) AS DECIMAL(38,4)) AS net_amount
FROM order_lines l
JOIN order_headers h ON l.order_id = h.order_id
JOIN accounts a ON h.account_id = a.account_id
