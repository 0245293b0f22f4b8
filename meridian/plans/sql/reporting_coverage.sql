WITH q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), mrr AS (
  SELECT DISTINCT q.subscription_name, m::DATE AS mrr_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS g(m)
  WHERE e > s AND contains(lower(product_name), 'server')
), weeks AS (
  SELECT subscription_name, g::DATE AS week_start
  FROM mrr, LATERAL generate_series(mrr_month, last_day(mrr_month), INTERVAL 1 DAY) t(g)
  WHERE dayofweek(g) = 0
), r AS (
  SELECT w.subscription_name, w.week_start, COUNT(p.ping_id) AS reports
  FROM weeks w LEFT JOIN pings p ON p.subscription_name = w.subscription_name
    AND p.recorded_at >= w.week_start AND p.recorded_at < w.week_start + INTERVAL 7 DAY
  GROUP BY 1, 2
)
SELECT subscription_name, week_start, reports > 0 AS reported, reports FROM r
