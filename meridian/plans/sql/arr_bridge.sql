WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT q.subscription_name, q.mrr, q.quantity, q.tier_rank, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m) WHERE e > s
), sm AS (
  SELECT subscription_name, mrr_month AS arr_month, SUM(mrr) * 12 AS arr, SUM(quantity) AS quantity, MAX(tier_rank) AS tier
  FROM mrr GROUP BY 1, 2
), b AS (SELECT subscription_name, MIN(arr_month) AS lo, MAX(arr_month) AS hi FROM sm GROUP BY 1),
spine AS (
  SELECT subscription_name, g::DATE AS arr_month
  FROM b, LATERAL generate_series(lo, hi + INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(g)
), f AS (
  SELECT spine.subscription_name, spine.arr_month, COALESCE(sm.arr, 0) AS arr, COALESCE(sm.quantity, 0) AS quantity, sm.tier
  FROM spine LEFT JOIN sm USING (subscription_name, arr_month)
), w AS (
  SELECT *, LAG(arr) OVER x AS parr, LAG(quantity) OVER x AS pq, LAG(tier) OVER x AS ptier, ROW_NUMBER() OVER x AS rn
  FROM f WINDOW x AS (PARTITION BY subscription_name ORDER BY arr_month)
), c AS (
  SELECT *,
    CASE WHEN quantity <> 0 THEN CAST(arr AS DOUBLE) / quantity END AS p,
    CASE WHEN pq <> 0 THEN CAST(parr AS DOUBLE) / pq END AS pp
  FROM w WHERE rn > 1
)
SELECT subscription_name, arr_month, CAST(arr AS DECIMAL(18,2)) AS arr, CAST(parr AS DECIMAL(18,2)) AS previous_arr,
  quantity, pq AS previous_quantity,
  CAST(round(CASE WHEN quantity <> pq AND pq > 0 THEN COALESCE(pp * (quantity - pq), 0)
                  WHEN quantity <> pq AND pq = 0 THEN arr ELSE 0 END, 2) AS DECIMAL(18,2)) AS seat_change_arr,
  CAST(round(CASE WHEN tier IS NOT DISTINCT FROM ptier THEN COALESCE(quantity * (p - pp), 0) ELSE 0 END, 2) AS DECIMAL(18,2)) AS price_change_arr,
  CAST(round(CASE WHEN tier IS DISTINCT FROM ptier THEN COALESCE(quantity * (p - pp), 0) ELSE 0 END, 2) AS DECIMAL(18,2)) AS tier_change_arr
FROM c
