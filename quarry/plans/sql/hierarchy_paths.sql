-- Root, depth and path of each category by walking parent links, with cycle guard.
WITH RECURSIVE n AS (SELECT count(*) AS c FROM categories),
walk(start_id, cur, steps, path) AS (
    SELECT category_id, category_id, 0, CAST(category_id AS VARCHAR) FROM categories
    UNION ALL
    SELECT w.start_id, c.parent_id, w.steps + 1, CAST(c.parent_id AS VARCHAR) || '/' || w.path
    FROM walk w JOIN categories c ON c.category_id = w.cur
    WHERE c.parent_id IS NOT NULL AND w.steps <= (SELECT c FROM n)
),
last AS (SELECT start_id, arg_max(cur, steps) AS cur, max(steps) AS steps,
                arg_max(path, steps) AS path
         FROM walk GROUP BY start_id),
classified AS (
    SELECT l.start_id, l.cur, l.steps, l.path,
           CASE WHEN l.steps > (SELECT c FROM n) THEN 'cycle'
                WHEN c.category_id IS NULL THEN 'dangling'
                WHEN c.parent_id IS NULL THEN 'rooted'
                ELSE 'cycle' END AS status
    FROM last l LEFT JOIN categories c ON c.category_id = l.cur)
SELECT start_id AS category_id, status,
       CASE WHEN status = 'rooted' THEN cur END AS root_id,
       CASE WHEN status = 'rooted' THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN status = 'rooted' THEN path END AS path
FROM classified
