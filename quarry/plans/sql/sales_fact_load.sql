WITH v AS (
    SELECT account_id, updated_at AS t, 0 AS c, NULL AS change_id, nation_key, segment FROM accounts
    UNION ALL
    SELECT account_id, changed_at, 1, change_id, nation_key, segment FROM account_updates WHERE account_id IS NOT NULL
), one AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY account_id, t ORDER BY c DESC, change_id DESC) = 1
), l AS (
    SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY line_id DESC) = 1
), o AS (
    SELECT order_id, h.account_id, order_ts, arg_max({'segment': segment, 'nation_key': nation_key}, t) FILTER (t <= order_ts) AS at_the_time,
           arg_min({'segment': segment, 'nation_key': nation_key}, t) AS first
    FROM order_headers h JOIN one USING (account_id) GROUP BY ALL
)
SELECT line_id, order_id, line_no, account_id, order_ts, coalesce(at_the_time, first).segment AS segment,
       coalesce(at_the_time, first).nation_key AS nation_key, sku, qty,
       CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * (1 - discount) AS DECIMAL(38,4)) AS net_amount
FROM l JOIN o USING (order_id) WHERE net_amount IS NOT NULL
