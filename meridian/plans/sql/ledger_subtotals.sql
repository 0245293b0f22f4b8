SELECT CASE WHEN GROUPING(subsidiary_id) = 1 THEN 'Total' ELSE CAST(subsidiary_id AS VARCHAR) END AS subsidiary,
       CASE WHEN GROUPING(account_type) = 1 THEN 'Total' ELSE account_type END AS account_type,
       posting_period, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount, COUNT(*) AS lines
FROM ledger_lines GROUP BY ROLLUP (subsidiary_id, account_type, posting_period)
