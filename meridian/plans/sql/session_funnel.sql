-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (step_pricing_at AT TIME ZONE 'UTC' AS step_pricing_at, step_plan_at AT TIME ZONE 'UTC' AS step_plan_at, step_checkout_at AT TIME ZONE 'UTC' AS step_checkout_at, step_form_at AT TIME ZONE 'UTC' AS step_form_at) FROM (
WITH kept AS (
  SELECT * FROM raw_events
  WHERE app_id IS NOT NULL AND app_id <> 'staging-app' AND NOT COALESCE(starts_with(v_tracker, 'test'), false)
), clean AS (
  SELECT * FROM kept WHERE event_id IN (SELECT event_id FROM kept GROUP BY 1 HAVING COUNT(*) = 1)
    AND NOT (contexts IS NOT NULL AND NOT json_valid(contexts))
    AND trim(dvce_created_tstamp) <> '' AND TRY_CAST(dvce_created_tstamp AS TIMESTAMP) IS NOT NULL
), s AS (
  SELECT domain_sessionid,
    MIN(derived_tstamp) FILTER (WHERE regexp_full_match(page_url, '.*/pricing/.*')) AS step_pricing_at,
    MIN(derived_tstamp) FILTER (WHERE regexp_full_match(page_url, '.*/plan-[0-9]+/.*')) AS step_plan_at,
    MIN(derived_tstamp) FILTER (WHERE regexp_full_match(se_category, '.*groups:billings.*')) AS step_checkout_at,
    MIN(derived_tstamp) FILTER (WHERE contains(unstruct_event, 'submit_form')) AS step_form_at
  FROM clean GROUP BY 1
)
SELECT *, (step_pricing_at IS NOT NULL)::INT + (step_plan_at IS NOT NULL)::INT
        + (step_checkout_at IS NOT NULL)::INT + (step_form_at IS NOT NULL)::INT AS steps_reached
FROM s
WHERE step_pricing_at IS NOT NULL OR step_plan_at IS NOT NULL OR step_checkout_at IS NOT NULL OR step_form_at IS NOT NULL
)
