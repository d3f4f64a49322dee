-- Buyers of 2024 (a) and 2025 (b) compared as sets and bags of orders.
WITH a AS (SELECT account_id, count(*) AS n FROM order_headers
           WHERE account_id IS NOT NULL
             AND order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2025-01-01'
           GROUP BY account_id),
     b AS (SELECT account_id, count(*) AS n FROM order_headers
           WHERE account_id IS NOT NULL
             AND order_ts >= TIMESTAMP '2025-01-01' AND order_ts < TIMESTAMP '2026-01-01'
           GROUP BY account_id)
SELECT coalesce(a.account_id, b.account_id) AS account_id,
       CASE WHEN a.n > 0 AND b.n > 0 THEN 'both' WHEN a.n > 0 THEN 'a_only' ELSE 'b_only' END AS membership,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_a,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_b,
       CAST(least(coalesce(a.n, 0), coalesce(b.n, 0)) AS BIGINT) AS bag_common,
       CAST(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0) AS BIGINT) AS bag_a_minus_b
FROM a FULL OUTER JOIN b ON a.account_id = b.account_id
