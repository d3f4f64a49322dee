-- Webhook data quality per source.
WITH p AS (SELECT source, payload_id, order_id,
                  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN CAST(body AS JSON) END AS j
           FROM payloads),
     d AS (SELECT source, payload_id, order_id, j IS NOT NULL AS is_valid,
                  CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS ref,
                  count(*) AS copies
           FROM p
           GROUP BY 1, 2, 3, 4, 5)
SELECT source,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_deliveries,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_redelivered_rows,
       count(*) FILTER (WHERE NOT is_valid) AS n_invalid,
       count(*) FILTER (WHERE order_id IS NULL
                           OR order_id NOT IN (SELECT order_id FROM order_headers)) AS n_unknown_order,
       count(*) FILTER (WHERE is_valid AND ref IS DISTINCT FROM order_id) AS n_ref_mismatch
FROM d
GROUP BY source
