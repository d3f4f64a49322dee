WITH l AS (
    SELECT order_id, CAST(qty AS DECIMAL(10, 0)) * unit_price * (1 - discount) AS net
    FROM (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY line_id DESC) = 1)
), s AS (
    SELECT order_id, count(*) AS n, CAST(CASE WHEN count(net) = count(*) THEN sum(net) END AS DECIMAL(38, 4)) AS lines_total
    FROM l GROUP BY 1
)
SELECT order_id, total, coalesce(n, 0) AS n_lines, lines_total,
       CAST(total - lines_total AS DECIMAL(38, 4)) AS difference,
       CASE WHEN total IS NULL THEN 'no_total' WHEN n IS NULL THEN 'no_lines' WHEN lines_total IS NULL THEN 'incomplete'
            WHEN round(lines_total, 2) = total THEN 'match' ELSE 'mismatch' END AS outcome
FROM order_headers LEFT JOIN s USING (order_id)
