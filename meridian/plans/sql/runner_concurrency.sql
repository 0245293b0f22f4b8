WITH j AS (
  SELECT j.runner_type AS runner_type, j.started_at AT TIME ZONE 'UTC' AS s, j.finished_at AT TIME ZONE 'UTC' AS f
  FROM (SELECT unnest(jobs) AS j FROM ci_pipelines) WHERE j.started_at < j.finished_at
), h AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', f - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start FROM j
), p AS (SELECT hour_start, runner_type, greatest(s, hour_start) AS s, least(f, hour_start + INTERVAL 1 HOUR) AS f FROM h),
peaks AS (
  SELECT a.hour_start, a.runner_type, a.s, COUNT(*) AS n
  FROM (SELECT DISTINCT hour_start, runner_type, s FROM p) a
  JOIN p b ON b.hour_start = a.hour_start AND b.runner_type IS NOT DISTINCT FROM a.runner_type AND b.s <= a.s AND b.f > a.s
  GROUP BY ALL
)
SELECT p.hour_start, p.runner_type, (SELECT MAX(n) FROM peaks k WHERE k.hour_start = p.hour_start AND k.runner_type IS NOT DISTINCT FROM p.runner_type) AS peak_jobs,
       COUNT(*) AS jobs, SUM((epoch_us(f) - epoch_us(s)) / 1e6) AS running_seconds
FROM p GROUP BY p.hour_start, p.runner_type
