-- The ten largest orders by stated total, ties by smaller id.
SELECT CAST(row_number() OVER (ORDER BY total DESC, order_id) AS INTEGER) AS rank_pos,
       order_id, account_id, total, order_ts
FROM order_headers
WHERE total IS NOT NULL
ORDER BY total DESC, order_id
LIMIT 10
