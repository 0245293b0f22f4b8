WITH kept AS (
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
), pick AS (
  SELECT event_id,
    arg_min(json_extract(v, '$.data'), i) FILTER (WHERE json_extract_string(v, '$.schema') LIKE '%/web_page/%') AS wp,
    arg_min(json_extract(v, '$.data'), i) FILTER (WHERE json_extract_string(v, '$.schema') LIKE '%/app_standard/%') AS app,
    arg_min(json_extract(v, '$.data'), i) FILTER (WHERE json_extract_string(v, '$.schema') LIKE '%/experiment/%') AS ex
  FROM entries GROUP BY 1
), ctx AS (
  SELECT c.*, date_trunc('month', derived_tstamp AT TIME ZONE 'UTC')::DATE AS event_month,
    json_extract_string(wp, '$.id') AS page_view_id,
    TRY_CAST(json_extract_string(app, '$.namespace_id') AS BIGINT) AS namespace_id,
    json_extract_string(app, '$.plan') AS plan,
    json_extract_string(app, '$.environment') AS environment,
    json_extract_string(app, '$.user_id') AS pseudonymous_user_id,
    json_extract_string(ex, '$.experiment') AS experiment_name,
    json_extract_string(ex, '$.variant') AS experiment_variant
  FROM clean c LEFT JOIN pick p USING (event_id)
)
, e AS (
  SELECT *, CAST(derived_tstamp AT TIME ZONE 'UTC' AS DATE) AS d FROM ctx
  WHERE pseudonymous_user_id IS NOT NULL AND environment = 'production'
)
SELECT date_trunc('month', d)::DATE AS activity_month, plan,
       COUNT(DISTINCT pseudonymous_user_id) AS active_users, COUNT(DISTINCT namespace_id) AS active_namespaces
FROM e WHERE d >= last_day(d) - INTERVAL 27 DAY GROUP BY 1, 2
