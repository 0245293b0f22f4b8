WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT q.*, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m)
  WHERE e > s
), g AS (
  SELECT mrr_month, account_id, subscription_name, lower(trim(product_name)) AS product,
         SUM(mrr) AS mrr, SUM(quantity) AS quantity
  FROM mrr GROUP BY ALL
), c AS (SELECT account_id, MIN(mrr_month) AS cohort_month FROM mrr GROUP BY 1)
SELECT g.mrr_month, g.account_id, COALESCE(a.parent_account_id, g.account_id) AS ultimate_parent_id,
       g.subscription_name, g.product, CAST(g.mrr AS DECIMAL(18,2)) AS mrr,
       CAST(g.mrr * 12 AS DECIMAL(18,2)) AS arr, g.quantity, c.cohort_month,
       (year(g.mrr_month) * 12 + month(g.mrr_month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS months_since_cohort
FROM g LEFT JOIN accounts a USING (account_id) JOIN c USING (account_id)
