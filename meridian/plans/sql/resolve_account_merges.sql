WITH RECURSIVE walk(account_id, cur, path, done) AS (
  SELECT account_id, account_id, [account_id], false FROM accounts
  UNION ALL
  SELECT w.account_id,
    CASE WHEN a.merged_to_account_id IS NULL OR list_contains(w.path, a.merged_to_account_id)
              OR a.merged_to_account_id NOT IN (SELECT account_id FROM accounts) THEN w.cur ELSE a.merged_to_account_id END,
    CASE WHEN a.merged_to_account_id IS NULL OR list_contains(w.path, a.merged_to_account_id)
              OR a.merged_to_account_id NOT IN (SELECT account_id FROM accounts) THEN w.path ELSE list_append(w.path, a.merged_to_account_id) END,
    a.merged_to_account_id IS NULL OR list_contains(w.path, a.merged_to_account_id)
              OR a.merged_to_account_id NOT IN (SELECT account_id FROM accounts)
  FROM walk w JOIN accounts a ON a.account_id = w.cur
  WHERE NOT w.done
), final AS (SELECT * FROM walk WHERE done)
SELECT f.account_id,
  CASE WHEN a.is_deleted OR (a.merged_to_account_id IS NOT NULL AND a.merged_to_account_id NOT IN (SELECT account_id FROM accounts))
       THEN -1 ELSE f.cur END AS surviving_account_id,
  CAST(len(f.path) - 1 AS INTEGER) AS hops, len(f.path) > 1 AS is_merged
FROM final f JOIN accounts a ON a.account_id = f.cur
