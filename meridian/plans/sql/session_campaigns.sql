WITH u AS (
  SELECT r.event_id, r.domain_userid, r.domain_sessionid, r.derived_tstamp AT TIME ZONE 'UTC' AS t,
         COALESCE(contains(r.unstruct_event, 'submit_form'), false) AS submits, NULLIF(p.utm_campaign, '') AS own
  FROM raw_events r JOIN {clean_raw_events} c USING (event_id) LEFT JOIN {page_dimension} p ON p.page_url = r.page_url
  WHERE r.app_id <> 'staging-app' AND NOT COALESCE(starts_with(r.v_tracker, 'test'), false)
), f AS (
  SELECT *, last_value(own IGNORE NULLS) OVER w AS campaign,
         last_value(CASE WHEN own IS NOT NULL THEN t END IGNORE NULLS) OVER w AS campaign_at
  FROM u WINDOW w AS (PARTITION BY domain_userid ORDER BY t, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT domain_userid, domain_sessionid, MIN(t) AS session_start,
       first(campaign ORDER BY t, event_id) AS campaign, first(campaign_at ORDER BY t, event_id) AS campaign_at,
       COUNT(*) AS events, COUNT(*) FILTER (submits) AS form_submissions, COUNT(*) FILTER (submits AND campaign IS NOT NULL) AS credited_submissions
FROM f GROUP BY 1, 2
