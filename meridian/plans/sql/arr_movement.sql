WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT q.account_id, q.mrr, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m)
  WHERE e > s
), p AS (
  SELECT COALESCE(a.parent_account_id, mrr.account_id) AS ultimate_parent_id, mrr_month AS arr_month,
         SUM(mrr) * 12 AS arr
  FROM mrr LEFT JOIN accounts a USING (account_id) GROUP BY ALL
), b AS (SELECT ultimate_parent_id, MIN(arr_month) lo, MAX(arr_month) hi FROM p GROUP BY 1),
spine AS (
  SELECT ultimate_parent_id, m::DATE AS arr_month
  FROM b, LATERAL generate_series(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m)
), f AS (
  SELECT s.ultimate_parent_id, s.arr_month, COALESCE(p.arr, 0) AS arr,
         LAG(COALESCE(p.arr, 0)) OVER (PARTITION BY s.ultimate_parent_id ORDER BY s.arr_month) AS prev
  FROM spine s LEFT JOIN p USING (ultimate_parent_id, arr_month)
)
SELECT ultimate_parent_id, arr_month, CAST(arr AS DECIMAL(18,2)) AS arr,
       CAST(COALESCE(prev, 0) AS DECIMAL(18,2)) AS previous_arr,
       CAST(arr - COALESCE(prev, 0) AS DECIMAL(18,2)) AS delta_arr,
       CASE WHEN prev IS NULL THEN 'New'
            WHEN arr = 0 AND prev > 0 THEN 'Churn'
            WHEN arr > 0 AND arr < prev THEN 'Contraction'
            WHEN arr > prev THEN 'Expansion'
            WHEN arr = prev THEN 'No Impact' END AS type_of_arr_change
FROM f
