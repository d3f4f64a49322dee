-- One row per order with its distinct lines as a sorted list.
WITH u AS (SELECT DISTINCT * FROM order_lines),
     g AS (SELECT order_id,
                  list(struct_pack(line_no := line_no, line_id := line_id, sku := sku, qty := qty,
                                   unit_price := unit_price, discount := discount,
                                   line_status := line_status, shipped_at := shipped_at)
                       ORDER BY line_no, line_id) AS lines
           FROM u GROUP BY order_id)
SELECT h.order_id, h.account_id, h.order_ts,
       CAST(coalesce(len(g.lines), 0) AS INTEGER) AS n_lines,
       CASE WHEN g.lines IS NULL THEN [] ELSE g.lines END AS lines
FROM order_headers h LEFT JOIN g ON h.order_id = g.order_id
