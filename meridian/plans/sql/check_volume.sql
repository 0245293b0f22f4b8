WITH d AS (SELECT CAST(collector_tstamp AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n FROM raw_events GROUP BY 1),
cal AS (
  SELECT g::DATE AS day FROM (SELECT MIN(day) lo, MAX(day) hi FROM d), LATERAL generate_series(lo, hi, INTERVAL 1 DAY) t(g)
), m AS (SELECT date_trunc('month', day)::DATE AS month, SUM(n) AS n FROM d GROUP BY 1),
lim AS (SELECT AVG(n) + 3 * stddev_samp(n) AS l FROM m)
SELECT 'daily_minimum' AS check_name, cal.day AS period_start, COALESCE(d.n, 0) AS observed_rows, 1000.0 AS threshold
FROM cal LEFT JOIN d USING (day) WHERE dayofweek(cal.day) NOT IN (0, 6) AND COALESCE(d.n, 0) < 1000
UNION ALL
SELECT 'monthly_outlier', month, n, round((SELECT l FROM lim), 2) FROM m WHERE n > (SELECT l FROM lim)
