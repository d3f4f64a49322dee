-- Per account, order counts per normalised priority.
SELECT account_id,
       count(*) FILTER (WHERE p = 'urgent') AS n_urgent,
       count(*) FILTER (WHERE p = 'high') AS n_high,
       count(*) FILTER (WHERE p = 'normal') AS n_normal,
       count(*) FILTER (WHERE p = 'low') AS n_low,
       count(*) FILTER (WHERE p IS NULL OR p NOT IN ('urgent', 'high', 'normal', 'low')) AS n_other
FROM (SELECT account_id, nullif(lower(trim(priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS p
      FROM order_headers WHERE account_id IS NOT NULL) h
GROUP BY account_id
