-- Accounts with cleaned names and segments, nation names and same-name counts.
WITH a AS (SELECT *,
                  nullif(regexp_replace(trim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                        '[ \t\n\r\f\x0B]+', ' ', 'g'), '') AS name_clean
           FROM accounts),
     k AS (SELECT lower(name_clean) AS name_key, count(*) AS n
           FROM a WHERE name_clean IS NOT NULL GROUP BY 1)
SELECT a.account_id,
       a.name_clean AS name,
       lower(a.name_clean) AS name_key,
       nullif(lower(trim(a.segment, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '') AS segment,
       a.nation_key,
       n.n_name AS nation_name,
       a.balance,
       CAST(coalesce(k.n, 0) AS BIGINT) AS n_same_name
FROM a
LEFT JOIN nation n ON a.nation_key = n.n_nationkey
LEFT JOIN k ON lower(a.name_clean) = k.name_key
