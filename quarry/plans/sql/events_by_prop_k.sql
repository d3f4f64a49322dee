-- Events grouped by the integer field k of their JSON props.
WITH e AS (SELECT event_id, user_id, value,
                  CASE WHEN props IS NOT NULL AND json_valid(props) AND json_type(props) = 'OBJECT'
                       THEN CAST(props AS JSON) END AS j
           FROM events)
SELECT CASE WHEN json_type(j, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(j, '$.k') AS BIGINT) END AS k,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT user_id) AS n_users,
       min(value) AS min_value,
       max(value) AS max_value
FROM e
GROUP BY 1
