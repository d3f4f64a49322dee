WITH e AS (SELECT CAST(ts AS DATE) AS day, user_id, event_type, ts FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
v AS (SELECT day, user_id, min(ts) AS t FROM e WHERE event_type = 'view' GROUP BY 1, 2),
c AS (SELECT day, user_id, min(e.ts) AS t FROM e JOIN v USING (day, user_id) WHERE event_type = 'click' AND ts > t GROUP BY 1, 2),
p AS (SELECT DISTINCT day, user_id, 1 AS bought FROM e JOIN c USING (day, user_id) WHERE event_type = 'purchase' AND ts > t)
SELECT day, count(*) AS n_viewed, count(c.t) AS n_clicked, count(bought) AS n_purchased
FROM v LEFT JOIN c USING (day, user_id) LEFT JOIN p USING (day, user_id) GROUP BY 1
