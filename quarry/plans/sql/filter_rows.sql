-- Urgent orders placed in 2024 (priority compared trimmed and case-folded).
SELECT *
FROM order_headers
WHERE lower(trim(priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'urgent'
  AND order_ts >= TIMESTAMP '2024-01-01 00:00:00'
  AND order_ts <  TIMESTAMP '2025-01-01 00:00:00'
