WITH e AS (
    SELECT DISTINCT user_id, ts, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), v AS (
    SELECT user_id, ts AS started_at, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_at FROM e WHERE event_type = 'view'
)
SELECT user_id, started_at, count(*) FILTER (event_type = 'error') AS n_errors,
       min(ts) FILTER (event_type = 'error') AS first_error_at, max(ts) FILTER (event_type = 'error') AS last_error_at
FROM v JOIN e USING (user_id)
WHERE ts >= started_at AND (next_at IS NULL OR ts < next_at) AND (ts > started_at OR event_type = 'purchase')
GROUP BY 1, 2 HAVING count(*) FILTER (event_type = 'purchase') = 0 AND count(*) FILTER (event_type = 'error') > 0
