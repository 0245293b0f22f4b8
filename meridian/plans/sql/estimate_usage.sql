WITH p AS (SELECT * FROM pings WHERE json_valid(stats_payload) AND json_type(stats_payload, '$.counts') = 'OBJECT'),
leaves AS (
  SELECT p.ping_id, p.instance_id, p.recorded_at, k AS key, json_extract(p.stats_payload, '$.counts."' || k || '"') AS v
  FROM p, LATERAL unnest(json_keys(p.stats_payload, '$.counts')) t(k)
), valid AS (
  SELECT ping_id, instance_id, recorded_at, 'counts.' || key AS metric_path, v::BIGINT AS metric_value,
         date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS ping_month
  FROM leaves WHERE json_type(v) IN ('BIGINT', 'UBIGINT') AND v::BIGINT <> -1
)
, last AS (
  SELECT instance_id, ping_month, arg_max(ping_id, (recorded_at, ping_id)) AS ping_id FROM valid GROUP BY 1, 2
), chosen AS (SELECT v.* FROM valid v JOIN last USING (instance_id, ping_month, ping_id)),
m AS (
  SELECT instance_id, metric_path, ping_month, ping_id,
    CASE WHEN metric_value - LAG(metric_value) OVER w < 0 THEN 0 ELSE metric_value - LAG(metric_value) OVER w END AS monthly_value
  FROM chosen WINDOW w AS (PARTITION BY instance_id, metric_path ORDER BY ping_month)
), q AS (
  SELECT *, date_trunc('month', effective_start_date)::DATE AS s,
         COALESCE(date_trunc('month', effective_end_date)::DATE, DATE '2024-02-01') AS e
  FROM charges
  WHERE charge_type = 'Recurring' AND subscription_status <> 'Draft' AND mrr IS NOT NULL AND mrr <> 0
), server AS (
  SELECT q.subscription_name, q.quantity, g::DATE AS usage_month
  FROM q, LATERAL generate_series(s, e - INTERVAL 1 MONTH, INTERVAL 1 MONTH) AS t(g)
  WHERE e > s AND contains(lower(product_name), 'server')
), lic AS (SELECT usage_month, SUM(quantity) AS l FROM server GROUP BY 1),
rep AS (
  SELECT r.usage_month, SUM(p.license_user_count) AS r
  FROM (SELECT DISTINCT instance_id, ping_month AS usage_month, ping_id FROM m) r
  JOIN pings p USING (ping_id)
  WHERE p.subscription_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM server s WHERE s.usage_month = r.usage_month AND s.subscription_name = p.subscription_name)
  GROUP BY 1
), rec AS (
  SELECT metric_path, ping_month AS usage_month, SUM(monthly_value) AS recorded FROM m GROUP BY 1, 2 HAVING SUM(monthly_value) IS NOT NULL
), pp AS (
  SELECT rec.*, CASE WHEN COALESCE(lic.l, 0) = 0 THEN 0.0 ELSE least(COALESCE(rep.r, 0) / lic.l, 1.0) END AS p
  FROM rec LEFT JOIN lic USING (usage_month) LEFT JOIN rep USING (usage_month)
)
SELECT metric_path, usage_month, recorded AS recorded_usage, round(p, 6) AS coverage,
  CAST(round(CASE WHEN p = 0 THEN recorded ELSE recorded + recorded * (1 - p) / p END, 0) AS BIGINT) AS estimated_usage
FROM pp
