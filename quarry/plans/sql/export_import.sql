-- What each format reads back: the order headers, unchanged, once per format.
SELECT 'parquet' AS format, * FROM order_headers
UNION ALL SELECT 'csv', * FROM order_headers
UNION ALL SELECT 'json', * FROM order_headers
