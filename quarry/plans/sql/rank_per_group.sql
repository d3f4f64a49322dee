-- Each account's three largest orders with row number, rank and dense rank.
SELECT account_id, order_id, total, row_num, rnk, dense_rnk
FROM (SELECT account_id, order_id, total,
             CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, order_id) AS INTEGER) AS row_num,
             CAST(rank() OVER (PARTITION BY account_id ORDER BY total DESC) AS INTEGER) AS rnk,
             CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY total DESC) AS INTEGER) AS dense_rnk
      FROM order_headers
      WHERE account_id IS NOT NULL AND total IS NOT NULL) ranked
WHERE row_num <= 3
