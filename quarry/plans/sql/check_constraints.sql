-- Violation counts of eight key, reference and value rules.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT 'line_key_repeated' AS rule, CAST(count(*) AS BIGINT) AS violations
FROM (SELECT order_id, line_no FROM d GROUP BY order_id, line_no
      HAVING count(DISTINCT line_id) > 1) k
UNION ALL
SELECT 'line_row_repeated', CAST((SELECT count(*) FROM order_lines) - (SELECT count(*) FROM d) AS BIGINT)
UNION ALL
SELECT 'line_orphan_order', CAST(count(DISTINCT line_id) AS BIGINT) FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
UNION ALL
SELECT 'line_bad_qty', CAST(count(DISTINCT line_id) AS BIGINT) FROM order_lines WHERE qty <= 0
UNION ALL
SELECT 'line_shipped_before_order', CAST(count(DISTINCT l.line_id) AS BIGINT)
FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
WHERE l.shipped_at < h.order_ts
UNION ALL
SELECT 'order_null_account', CAST(count(*) AS BIGINT) FROM order_headers WHERE account_id IS NULL
UNION ALL
SELECT 'order_orphan_account', CAST(count(*) AS BIGINT) FROM order_headers h
WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = h.account_id)
UNION ALL
SELECT 'account_unknown_nation', CAST(count(*) AS BIGINT) FROM accounts a
WHERE nation_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM nation n WHERE n.n_nationkey = a.nation_key)
