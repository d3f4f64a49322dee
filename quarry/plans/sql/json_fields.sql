-- Typed fields of each distinct webhook body, with a validity flag.
WITH p AS (SELECT DISTINCT payload_id, body FROM payloads),
     v AS (SELECT payload_id,
                  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN CAST(body AS JSON) END AS j
           FROM p)
SELECT payload_id,
       j IS NOT NULL AS is_valid,
       CASE WHEN json_type(j, '$.event') = 'VARCHAR' THEN json_extract_string(j, '$.event') END AS event,
       CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_ref,
       CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
            THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.amount') AS DECIMAL(38,18)), 2)
                          AS DECIMAL(12,2)) END AS amount,
       CASE WHEN json_type(j, '$.tags') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.tags') AS INTEGER) END AS n_tags,
       CASE WHEN json_type(j, '$.note') = 'VARCHAR' THEN json_extract_string(j, '$.note') END AS note
FROM v
