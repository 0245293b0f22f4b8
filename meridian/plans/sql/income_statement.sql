SELECT posting_period, subsidiary_id,
  CASE WHEN account_number BETWEEN 4000 AND 4999 THEN 'Revenue' WHEN account_number BETWEEN 5000 AND 5999 THEN 'Cost of Revenue'
       WHEN account_number BETWEEN 6000 AND 6999 THEN 'Operating Expense' WHEN account_number BETWEEN 7000 AND 7999 THEN 'Other' END AS account_class,
  CAST(round(SUM(CASE WHEN account_type IN ('Income', 'OthIncome') THEN -amount * exchange_rate ELSE amount * exchange_rate END), 2) AS DECIMAL(18,2)) AS amount_usd,
  COUNT(*) AS lines
FROM ledger_lines
WHERE account_type IN ('Income', 'COGS', 'Expense', 'OthIncome', 'OthExpense') AND exchange_rate IS NOT NULL
GROUP BY ALL
