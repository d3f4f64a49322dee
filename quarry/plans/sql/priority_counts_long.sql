-- Per account, the order count of each normalised priority that occurs (others as 'other').
SELECT account_id,
       CASE WHEN p IN ('urgent', 'high', 'normal', 'low') THEN p ELSE 'other' END AS priority,
       count(*) AS n
FROM (SELECT account_id, nullif(lower(trim(priority, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS p
      FROM order_headers WHERE account_id IS NOT NULL) h
GROUP BY 1, 2
