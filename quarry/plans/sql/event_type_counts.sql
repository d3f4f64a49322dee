-- Per user, distinct event ids of each event type, and of any other or missing type.
SELECT user_id,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'click') AS n_click,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'error') AS n_error,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS n_purchase,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'signup') AS n_signup,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'view') AS n_view,
       count(DISTINCT event_id) FILTER (WHERE event_type IS NULL
           OR event_type NOT IN ('click', 'error', 'purchase', 'signup', 'view')) AS n_other
FROM events
WHERE user_id IS NOT NULL
GROUP BY user_id
