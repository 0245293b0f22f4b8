-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (trial_seen_at AT TIME ZONE 'UTC' AS trial_seen_at, converted_at AT TIME ZONE 'UTC' AS converted_at) FROM (
WITH t AS (SELECT namespace_id, MIN(uploaded_at) AS trial_seen_at FROM namespace_extracts WHERE plan_name = 'trial' GROUP BY 1),
p AS (
  SELECT t.namespace_id, arg_min(x.uploaded_at, (x.uploaded_at, x.plan_name)) AS converted_at,
         arg_min(x.plan_name, (x.uploaded_at, x.plan_name)) AS converted_plan
  FROM t JOIN namespace_extracts x ON x.namespace_id = t.namespace_id AND x.uploaded_at >= t.trial_seen_at
  WHERE x.plan_name IN ('premium', 'ultimate') GROUP BY 1
)
SELECT t.namespace_id, t.trial_seen_at, p.converted_at IS NOT NULL AS converted, p.converted_at, p.converted_plan
FROM t LEFT JOIN p USING (namespace_id)
)
