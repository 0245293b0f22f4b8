WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT q.account_id, q.mrr, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m) WHERE e > s
), p AS (
  SELECT COALESCE(a.parent_account_id, mrr.account_id) AS pid, mrr_month AS m, SUM(mrr) AS mrr
  FROM mrr LEFT JOIN accounts a USING (account_id)
  WHERE mrr_month < DATE '2024-01-01' GROUP BY ALL
), l AS (
  SELECT pid, m AS latest_month, CAST(mrr * 12 AS DECIMAL(18,2)) AS arr FROM p
  QUALIFY ROW_NUMBER() OVER (PARTITION BY pid ORDER BY m DESC) = 1
), r AS (SELECT *, RANK() OVER (ORDER BY arr DESC) AS arr_rank FROM l)
SELECT pid AS ultimate_parent_id, latest_month, arr, arr_rank,
  CASE WHEN arr < 5000 THEN 'Under 5K' WHEN arr < 50000 THEN '5K to 50K' WHEN arr < 100000 THEN '50K to 100K'
       WHEN arr < 500000 THEN '100K to 500K' WHEN arr < 1000000 THEN '500K to 1M' ELSE '1M and above' END AS arr_segment,
  CASE WHEN arr_rank < 26 THEN 'First 25 Customer' WHEN arr_rank < 51 THEN '26 - 50 Customer'
       WHEN arr_rank < 101 THEN '51 - 100 Customer' WHEN arr_rank < 501 THEN '101 - 500 Customer'
       WHEN arr_rank < 1001 THEN '501 - 1000 Customer' WHEN arr_rank < 5001 THEN '1001 - 5000 Customer'
       ELSE '5000+ Customer' END AS rank_segment
FROM r
