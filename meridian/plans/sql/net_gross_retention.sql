WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT q.account_id, q.mrr, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m) WHERE e > s
), p AS (
  SELECT COALESCE(a.parent_account_id, mrr.account_id) AS pid, mrr_month AS m, SUM(mrr) * 12 AS arr
  FROM mrr LEFT JOIN accounts a USING (account_id) GROUP BY ALL
), last AS (SELECT MAX(mrr_month) AS lm FROM mrr)
SELECT b.pid AS ultimate_parent_id, (b.m + INTERVAL 12 MONTH)::DATE AS retention_month,
       CAST(b.arr AS DECIMAL(18,2)) AS prior_year_arr,
       CAST(COALESCE(l.arr, 0) AS DECIMAL(18,2)) AS net_retention_arr,
       CAST(CASE WHEN COALESCE(l.arr, 0) > 0 THEN least(COALESCE(l.arr, 0), b.arr) ELSE 0 END AS DECIMAL(18,2)) AS gross_retention_arr
FROM p b LEFT JOIN p l ON l.pid = b.pid AND l.m = (b.m + INTERVAL 12 MONTH)::DATE, last
WHERE b.arr > 0 AND (b.m + INTERVAL 12 MONTH)::DATE <= last.lm
