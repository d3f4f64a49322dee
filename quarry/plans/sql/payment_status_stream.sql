WITH p AS (SELECT DISTINCT payload_id, order_id, received_at, body FROM payloads),
     v AS (SELECT order_id, received_at,
                  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS j
           FROM p),
     f AS (SELECT order_id, received_at, CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
                  CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                       THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS amount
           FROM v),
     s AS (SELECT order_id, count(*) FILTER (event = 'payment') AS n_payments,
                  coalesce(sum(amount) FILTER (event = 'payment'), 0) AS paid,
                  count(*) FILTER (event = 'refund') AS n_refunds,
                  coalesce(sum(amount) FILTER (event = 'refund'), 0) AS refunded, max(received_at) AS last_at
           FROM f WHERE event IN ('payment', 'refund') AND amount IS NOT NULL GROUP BY 1)
SELECT s.order_id, n_payments, CAST(paid AS DECIMAL(38,2)) AS paid, n_refunds, CAST(refunded AS DECIMAL(38,2)) AS refunded,
       CAST(total - paid + refunded AS DECIMAL(38,2)) AS open_balance, last_at
FROM s LEFT JOIN order_headers h ON h.order_id = s.order_id
