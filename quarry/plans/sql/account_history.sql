WITH v AS (
    SELECT account_id, updated_at AS t, 0 AS c, NULL AS change_id, name, nation_key, balance, segment FROM accounts
    UNION ALL
    SELECT account_id, changed_at, 1, change_id, name, nation_key, balance, segment
    FROM account_updates WHERE account_id IS NOT NULL
), one AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY account_id, t ORDER BY c DESC, change_id DESC) = 1
), changed AS (
    SELECT * FROM one WINDOW w AS (PARTITION BY account_id ORDER BY t)
    QUALIFY row_number() OVER w = 1
        OR name IS DISTINCT FROM lag(name) OVER w OR nation_key IS DISTINCT FROM lag(nation_key) OVER w
        OR balance IS DISTINCT FROM lag(balance) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT account_id, t AS valid_from, lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current,
       name, nation_key, balance, segment
FROM changed WINDOW w AS (PARTITION BY account_id ORDER BY t)
