-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH v AS (
  SELECT namespace_id, parent_id, owner_id, namespace_name, namespace_path, namespace_type, plan_name,
         visibility_level, shared_runners_minutes_limit, created_at, updated_at,
         MIN(uploaded_at) AS valid_from, MAX(uploaded_at) AS last_load
  FROM namespace_extracts GROUP BY ALL
), k AS (SELECT namespace_id, MAX(last_load) AS key_last FROM v GROUP BY 1),
newest AS (SELECT MAX(uploaded_at) AS n FROM namespace_extracts),
w AS (
  SELECT v.*, LEAD(valid_from) OVER (PARTITION BY namespace_id ORDER BY valid_from, namespace_name NULLS FIRST, plan_name NULLS FIRST, parent_id NULLS FIRST, owner_id NULLS FIRST, namespace_path NULLS FIRST, namespace_type NULLS FIRST, visibility_level NULLS FIRST, shared_runners_minutes_limit NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST) AS nxt
  FROM v
), h AS (
  SELECT w.*, COALESCE(nxt - INTERVAL 1 MILLISECOND, CASE WHEN k.key_last <> newest.n THEN k.key_last END) AS valid_to
  FROM w JOIN k USING (namespace_id), newest
), kept AS (
  SELECT * FROM h QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) ORDER BY valid_from DESC, valid_to DESC NULLS FIRST) = 1
), days AS (
  SELECT kept.*, g::DATE AS snapshot_date
  FROM kept, LATERAL generate_series(CAST(valid_from AT TIME ZONE 'UTC' AS DATE),
        COALESCE(CAST(valid_to AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY, DATE '2024-02-01'), INTERVAL 1 DAY) t(g)
)
SELECT snapshot_date, namespace_id, parent_id, plan_name, visibility_level, valid_from, valid_to FROM days
QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id, snapshot_date ORDER BY valid_from DESC, valid_to DESC NULLS FIRST) = 1
)
