WITH p AS (SELECT * FROM pings WHERE json_valid(stats_payload) AND json_type(stats_payload, '$.counts') = 'OBJECT'),
leaves AS (
  SELECT p.ping_id, p.instance_id, p.recorded_at, k AS key, json_extract(p.stats_payload, '$.counts."' || k || '"') AS v
  FROM p, LATERAL unnest(json_keys(p.stats_payload, '$.counts')) t(k)
), valid AS (
  SELECT ping_id, instance_id, recorded_at, 'counts.' || key AS metric_path, v::BIGINT AS metric_value,
         date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS ping_month
  FROM leaves WHERE json_type(v) IN ('BIGINT', 'UBIGINT') AND v::BIGINT <> -1
), last AS (
  SELECT instance_id, ping_month, arg_max(ping_id, (recorded_at, ping_id)) AS ping_id FROM valid GROUP BY 1, 2
), chosen AS (SELECT v.* FROM valid v JOIN last USING (instance_id, ping_month, ping_id))
SELECT instance_id, metric_path, ping_month, ping_id, metric_value AS all_time_value,
  CASE WHEN metric_value - LAG(metric_value) OVER w < 0 THEN 0 ELSE metric_value - LAG(metric_value) OVER w END AS monthly_value
FROM chosen WINDOW w AS (PARTITION BY instance_id, metric_path ORDER BY ping_month)
