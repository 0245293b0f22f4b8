-- One row per qualifying recurring charge and month m with month(start) <= m < month(end);
-- an open end runs to the month before 2024-02.
WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
)
SELECT charge_id, subscription_id, subscription_name, account_id, product_name,
       m::DATE AS mrr_month, mrr, CAST(mrr * 12 AS DECIMAL(18,2)) AS arr, quantity
FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m)
WHERE e > s
