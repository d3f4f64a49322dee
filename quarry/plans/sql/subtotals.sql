-- Order counts and totals at four levels of (status, normalised priority).
SELECT CAST(grouping(status, priority) AS INTEGER) AS level,
       status, priority,
       count(*) AS n_orders,
       CAST(sum(total) AS DECIMAL(22,2)) AS sum_total
FROM (SELECT status, nullif(lower(trim(priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS priority, total
      FROM order_headers) h
GROUP BY CUBE (status, priority)
