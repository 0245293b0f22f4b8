-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (derived_tstamp AT TIME ZONE 'UTC' AS derived_tstamp) FROM (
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
  SELECT w.namespace_id, w.plan_name, w.valid_from,
         COALESCE(nxt - INTERVAL 1 MILLISECOND, CASE WHEN k.key_last <> newest.n THEN k.key_last END) AS valid_to
  FROM w JOIN k USING (namespace_id), newest
), kept AS (
  SELECT * FROM raw_events
  WHERE app_id IS NOT NULL AND app_id <> 'staging-app' AND NOT COALESCE(starts_with(v_tracker, 'test'), false)
), clean AS (
  SELECT * FROM kept WHERE event_id IN (SELECT event_id FROM kept GROUP BY 1 HAVING COUNT(*) = 1)
    AND NOT (contexts IS NOT NULL AND NOT json_valid(contexts))
    AND trim(dvce_created_tstamp) <> '' AND TRY_CAST(dvce_created_tstamp AS TIMESTAMP) IS NOT NULL
), entries AS (
  SELECT event_id, e.i, e.v
  FROM clean, LATERAL (
    SELECT generate_subscripts(arr, 1) AS i, unnest(arr) AS v
    FROM (SELECT CAST(json_extract(CASE WHEN json_valid(contexts) THEN contexts END, '$.data') AS JSON[]) AS arr)
  ) e
  WHERE contexts IS NOT NULL AND json_type(json_extract(CASE WHEN json_valid(contexts) THEN contexts END, '$.data')) = 'ARRAY'
), app AS (
  SELECT event_id,
    arg_min(json_extract(v, '$.data'), i) FILTER (WHERE json_extract_string(v, '$.schema') LIKE '%/app_standard/%') AS a
  FROM entries GROUP BY 1
), ev AS (
  SELECT c.event_id, c.derived_tstamp, TRY_CAST(json_extract_string(a, '$.namespace_id') AS BIGINT) AS namespace_id,
         json_extract_string(a, '$.plan') AS context_plan
  FROM clean c JOIN app USING (event_id)
)
SELECT ev.event_id, ev.namespace_id, ev.derived_tstamp, ev.context_plan, h.plan_name AS plan_at_event
FROM ev LEFT JOIN h ON h.namespace_id = ev.namespace_id AND h.valid_from <= ev.derived_tstamp
  AND (h.valid_to IS NULL OR ev.derived_tstamp < h.valid_to)
WHERE ev.namespace_id IS NOT NULL
)
