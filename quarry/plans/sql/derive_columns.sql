-- Calendar, label, band and lateness columns of every order.
SELECT order_id,
       CAST(date_trunc('month', order_ts) AS DATE) AS order_month,
       CAST(dayofweek(order_ts) + 1 AS INTEGER) AS order_dow,
       nullif(lower(trim(priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS priority_norm,
       CASE WHEN total < 50 THEN 'small' WHEN total < 500 THEN 'medium'
            WHEN total >= 500 THEN 'large' END AS total_band,
       CAST(epoch_us(ingested_at) - epoch_us(order_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS delay_hours,
       CAST(epoch_us(ingested_at) - epoch_us(order_ts) AS DOUBLE) / CAST(3600000000 AS DOUBLE) > 24 AS is_late
FROM order_headers
