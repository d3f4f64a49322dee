-- The account snapshot after applying the valid changes of the batch.
WITH k AS (SELECT account_id, count(*) AS n FROM account_updates
           WHERE account_id IS NOT NULL GROUP BY account_id),
     v AS (SELECT u.* FROM account_updates u JOIN k ON u.account_id = k.account_id WHERE k.n = 1)
SELECT coalesce(a.account_id, v.account_id) AS account_id,
       CASE WHEN v.account_id IS NOT NULL THEN v.name ELSE a.name END AS name,
       CASE WHEN v.account_id IS NOT NULL THEN v.nation_key ELSE a.nation_key END AS nation_key,
       CASE WHEN v.account_id IS NOT NULL THEN v.balance ELSE a.balance END AS balance,
       CASE WHEN v.account_id IS NOT NULL THEN v.segment ELSE a.segment END AS segment,
       CASE WHEN a.account_id IS NOT NULL THEN a.created_at ELSE v.changed_at END AS created_at,
       CASE WHEN v.account_id IS NOT NULL THEN v.changed_at ELSE a.updated_at END AS updated_at
FROM accounts a FULL OUTER JOIN v ON a.account_id = v.account_id
