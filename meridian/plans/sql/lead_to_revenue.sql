-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (first_touch_at AT TIME ZONE 'UTC' AS first_touch_at) FROM (
WITH people AS (SELECT record_id, lower(trim(email)) AS email_key FROM contacts WHERE email IS NOT NULL),
t AS (
  SELECT touchpoint_id, record_id, touchpoint_ts, channel,
    CASE WHEN opportunity_id IS NULL THEN NULL
         WHEN length(opportunity_id) = 15 THEN opportunity_id || array_to_string(list_transform([0, 1, 2], lambda c:
      substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ012345', CAST(list_sum(list_transform([0, 1, 2, 3, 4], lambda i:
        CASE WHEN regexp_full_match(substr(opportunity_id, c * 5 + i + 1, 1), '[A-Z]') THEN (1 << i) ELSE 0 END)) AS BIGINT) + 1, 1)), '')
         ELSE opportunity_id END AS opp18
  FROM touchpoints
), pt AS (SELECT * FROM t JOIN people USING (record_id)),
latest AS (
  SELECT DISTINCT * FROM deal_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY opportunity_id ORDER BY snapshot_date DESC, stage_name, net_arr) = 1
), firsts AS (
  SELECT email_key, touchpoint_ts AS first_touch_at, channel AS first_channel FROM pt
  QUALIFY ROW_NUMBER() OVER (PARTITION BY email_key ORDER BY touchpoint_ts, touchpoint_id) = 1
), opps AS (
  SELECT o.email_key, COUNT(*) AS opportunities,
    COUNT(*) FILTER (WHERE l.stage_name = 'Closed Won') AS won_opportunities,
    SUM(l.net_arr) FILTER (WHERE l.stage_name = 'Closed Won') AS won_net_arr
  FROM (SELECT DISTINCT email_key, opp18 FROM pt WHERE opp18 IS NOT NULL) o
  LEFT JOIN latest l ON l.opportunity_id = o.opp18 GROUP BY 1
)
SELECT f.email_key, f.first_touch_at, f.first_channel, COALESCE(o.opportunities, 0) AS opportunities,
  COALESCE(o.won_opportunities, 0) AS won_opportunities, CAST(COALESCE(o.won_net_arr, 0) AS DECIMAL(18,2)) AS won_net_arr
FROM firsts f LEFT JOIN opps o USING (email_key)
)
