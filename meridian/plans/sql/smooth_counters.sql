WITH p AS (SELECT * FROM pings WHERE json_valid(stats_payload) AND json_type(stats_payload, '$.counts') = 'OBJECT'),
leaves AS (
  SELECT p.ping_id, p.instance_id, p.recorded_at, k AS key, json_extract(p.stats_payload, '$.counts."' || k || '"') AS v
  FROM p, LATERAL unnest(json_keys(p.stats_payload, '$.counts')) t(k)
), valid AS (
  SELECT ping_id, instance_id, recorded_at, 'counts.' || key AS metric_path, v::BIGINT AS metric_value,
         date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS ping_month
  FROM leaves WHERE json_type(v) IN ('BIGINT', 'UBIGINT') AND v::BIGINT <> -1
)
, per_day AS (
  SELECT instance_id, metric_path, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS d,
         arg_max(metric_value, (recorded_at, ping_id)) AS v
  FROM valid GROUP BY 1, 2, 3
), iv AS (
  SELECT instance_id, metric_path, LAG(d) OVER w AS d0, d AS d1, LAG(v) OVER w AS v0, v AS v1
  FROM per_day WINDOW w AS (PARTITION BY instance_id, metric_path ORDER BY d)
), days AS (
  SELECT instance_id, metric_path, g::DATE AS day, greatest(v1 - v0, 0) / (d1 - d0) AS rate
  FROM iv, LATERAL generate_series(d0 + INTERVAL 1 DAY, d1, INTERVAL 1 DAY) t(g) WHERE d0 IS NOT NULL
)
SELECT instance_id, metric_path, date_trunc('month', day)::DATE AS usage_month, CAST(COUNT(*) AS INTEGER) AS covered_days,
  CAST(round(SUM(rate) * day(last_day(date_trunc('month', day)::DATE)) / COUNT(*) + 1e-9, 0) AS BIGINT) AS estimated_monthly_value
FROM days GROUP BY 1, 2, 3
