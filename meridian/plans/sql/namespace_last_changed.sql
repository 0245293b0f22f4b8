-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (first_seen_at AT TIME ZONE 'UTC' AS first_seen_at, last_changed_at AT TIME ZONE 'UTC' AS last_changed_at) FROM (
WITH d AS (
  SELECT * FROM namespace_extracts
  QUALIFY ROW_NUMBER() OVER (PARTITION BY namespace_id, uploaded_at ORDER BY updated_at DESC, plan_name ASC NULLS FIRST) = 1
), c AS (
  SELECT *, CASE WHEN ROW_NUMBER() OVER w = 1
      OR LAG(parent_id) OVER w IS DISTINCT FROM parent_id
      OR LAG(plan_name) OVER w IS DISTINCT FROM plan_name
      OR LAG(visibility_level) OVER w IS DISTINCT FROM visibility_level
      OR LAG(namespace_name) OVER w IS DISTINCT FROM namespace_name THEN uploaded_at END AS change_at
  FROM d WINDOW w AS (PARTITION BY namespace_id ORDER BY uploaded_at)
), k AS (
  SELECT namespace_id, MIN(uploaded_at) AS first_seen_at, MAX(change_at) AS last_changed_at FROM c GROUP BY 1
)
SELECT k.namespace_id, k.first_seen_at, k.last_changed_at,
       (SELECT COUNT(*) FROM d WHERE d.namespace_id = k.namespace_id AND d.uploaded_at >= k.last_changed_at)::INT AS extracts_since_change
FROM k
WHERE k.namespace_id IN (SELECT namespace_id FROM namespace_extracts WHERE uploaded_at = (SELECT MAX(uploaded_at) FROM namespace_extracts))
)
