-- Accounts of segment 'Wholesale ' (compared trimmed, case-folded) with balance >= 1000.00.
SELECT *
FROM accounts
WHERE lower(trim(segment, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = lower(trim('Wholesale ', ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
  AND balance >= 1000.00
