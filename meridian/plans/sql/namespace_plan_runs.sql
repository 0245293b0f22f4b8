-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (run_start AT TIME ZONE 'UTC' AS run_start, run_end AT TIME ZONE 'UTC' AS run_end) FROM (
WITH d AS (
  SELECT * FROM namespace_extracts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id, uploaded_at ORDER BY updated_at DESC, plan_name ASC NULLS FIRST) = 1
), f AS (
  SELECT *, CASE WHEN LAG(plan_name) OVER w IS NOT DISTINCT FROM plan_name AND ROW_NUMBER() OVER w > 1 THEN 0 ELSE 1 END AS new_run
  FROM d WINDOW w AS (PARTITION BY namespace_id ORDER BY uploaded_at)
), r AS (
  SELECT *, SUM(new_run) OVER (PARTITION BY namespace_id ORDER BY uploaded_at ROWS UNBOUNDED PRECEDING) AS run FROM f
), g AS (
  SELECT namespace_id, run, any_value(plan_name) AS plan_name, MIN(uploaded_at) AS run_start, COUNT(*) AS extracts
  FROM r GROUP BY 1, 2
)
SELECT namespace_id, plan_name, run_start,
       LEAD(run_start) OVER (PARTITION BY namespace_id ORDER BY run) AS run_end, extracts
FROM g
)
