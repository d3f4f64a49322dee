-- Hours from order to first and last shipped line, percentiles per normalised priority.
WITH s AS (SELECT order_id, min(shipped_at) AS first_ship, max(shipped_at) AS last_ship
           FROM order_lines WHERE shipped_at IS NOT NULL GROUP BY order_id),
     t AS (SELECT nullif(lower(trim(h.priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS priority,
                  CAST(epoch_us(s.first_ship) - epoch_us(h.order_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS to_first,
                  CAST(epoch_us(s.last_ship) - epoch_us(h.order_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS to_last
           FROM order_headers h JOIN s ON h.order_id = s.order_id)
SELECT priority,
       count(*) AS n_orders,
       quantile_cont(to_first, 0.5) AS p50_hours_to_first,
       quantile_cont(to_first, 0.9) AS p90_hours_to_first,
       quantile_cont(to_last, 0.5) AS p50_hours_to_last,
       quantile_cont(to_last, 0.9) AS p90_hours_to_last
FROM t
GROUP BY priority
