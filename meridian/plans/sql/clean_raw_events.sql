-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (derived_tstamp AT TIME ZONE 'UTC' AS derived_tstamp, collector_tstamp AT TIME ZONE 'UTC' AS collector_tstamp) FROM (
WITH kept AS (
  SELECT * FROM raw_events
  WHERE app_id IS NOT NULL AND app_id <> 'staging-app' AND NOT COALESCE(starts_with(v_tracker, 'test'), false)
), single AS (
  SELECT * FROM kept WHERE event_id IN (SELECT event_id FROM kept GROUP BY 1 HAVING COUNT(*) = 1)
)
SELECT event_id, app_id, event, derived_tstamp, collector_tstamp,
       date_trunc('month', derived_tstamp AT TIME ZONE 'UTC')::DATE AS event_month,
       domain_userid, domain_sessionid, page_url, contexts
FROM single
WHERE NOT (contexts IS NOT NULL AND NOT json_valid(contexts))
  AND trim(dvce_created_tstamp) <> '' AND TRY_CAST(dvce_created_tstamp AS TIMESTAMP) IS NOT NULL
)
